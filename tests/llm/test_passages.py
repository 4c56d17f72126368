from pyspark.sql import functions as F

from llm import passages

LONG = "this line has more than five words"


def test_first_occurrence_stays(spark):
    rows = [
        (3, f"Own words of document number three\n{LONG}\nend", "a"),
        (1, f"start\n{LONG.upper()}  \nshort line\n{LONG}", "b"),
        (2, LONG, "c"),
        (4, f"short line\n\n{LONG}", None),
        (5, None, "d"),
        (6, "", "e"),
        (7, f"émigré {LONG} 😀\némigré  {LONG} 😀\nshort line", "f"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").withColumn("digest", F.lit(1)).withColumn("removed", F.lit(0))
    found = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    assert {i: r.text for i, r in found.items()} == {
        1: f"start\n{LONG.upper()}  \nshort line",
        2: "",
        3: "Own words of document number three\nend",
        4: "short line\n",
        5: None,
        6: "",
        7: f"émigré {LONG} 😀\nshort line",
    }
    texts = {i: t for i, t, _ in rows}
    for i, r in found.items():
        assert r.digest == 1 and r.spans == {i: s for i, _, s in rows}[i]
        for span in r.removed or []:
            assert " ".join(texts[i][span.start : span.start + span.length].lower().split()).endswith((LONG, "😀"))
    assert {i for i, r in found.items() if r.removed} == {1, 2, 3, 4, 7}


def test_equals_a_plain_pass_over_the_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    seen, expected = set(), {}
    for r in docs.orderBy("doc_id").collect():
        kept = []
        for line in (r.text or "").split("\n"):
            words = tuple(line.lower().split())
            if len(words) < 5 or words not in seen:
                kept.append(line)
            seen.add(words)
        expected[r.doc_id] = "\n".join(kept)
    found = passages.drop_repeated_passages(docs, sentence_words=10**9).collect()
    assert {r.doc_id: r.text or "" for r in found} == expected


def test_passages_within_paragraphs(spark):
    shared = "This passage has eight words or even more. So has this one, which follows right behind it."
    rows = [(1, f"Alpha starts. {shared} Alpha ends."), (2, f"Beta starts and then {shared} Beta ends."), (3, f"x\nGamma. {shared}\nGamma ends."), (4, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).collect()}
    assert found == {
        1: rows[0][1],
        2: "Beta starts and then This passage has eight words or even more. Beta ends.",
        3: "x\nGamma.\nGamma ends.",
        4: "",
    }


def test_scripts_without_spaces(spark):
    shared, thai = "这个句子在两个文档里都出现过所以只应该保留一次。", "ประโยคนี้ปรากฏในเอกสารสองฉบับจึงควรเก็บไว้เพียงครั้งเดียว"
    rows = [
        (1, f"第一个文档有自己的开头。{shared}然后结束。\n{thai}"),
        (2, f"{shared}第二个文档的其他内容在这里继续下去。\n{thai}\n短行"),
        (3, f"他说：「{shared}」第三个文档。\n短行"),
        (4, f"Starts in English. {shared}后面还有。"),
        (5, shared),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).collect()}
    assert found == {
        1: rows[0][1],
        2: "第二个文档的其他内容在这里继续下去。\n短行",
        3: rows[2][1],
        4: "Starts in English. 后面还有。",
        5: "",
    }


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, f"{LONG}\n{LONG}"), (1, f"{LONG}\n{LONG}"), (1, f"other\n{LONG}")], "doc_id long, text string")
    found = sorted(r.text for r in passages.drop_repeated_passages(docs).collect())
    assert sum(LONG in t for t in found) in (1, 2)
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0
