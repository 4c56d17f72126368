import numpy as np

from llm.recompression import Grammar
from llm.runs import collapse_runs


def brute_force(words, exponent=4, least=6):
    """Runs by comparing the words of every period."""
    found = {}
    for q in range(1, len(words) // exponent + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + q
                if length >= max(least, exponent * q):
                    found.setdefault((start, length), q)
                start = None
    runs = sorted((s, n, q) for (s, n), q in found.items())
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    texts = []
    for k in range(300):
        words = [str(x) for x in rng.integers(0, rng.choice([1, 2, 3, 50]), rng.integers(0, 120))]
        if k % 2:
            at, p = rng.integers(0, 40), rng.integers(1, 12)
            unit = [str(x) for x in rng.integers(0, 30, p)]
            words[at:at] = (unit * 9)[: rng.integers(3 * p, 9 * p)]
        texts.append(words)
    rows = [(k, ("\t" if k % 3 else " \n").join(words), "x") for k, words in enumerate(texts)]
    rows += [(300, None, "x"), (301, " \r\x0b", "x"), (302, "a a " * 7, "x"), (302, "a a " * 7, "x"), (None, "b " * 2000, "x")]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string").repartition(3)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: ([tuple(run) for run in r.runs], r.text) for r in found}
    for k, words in enumerate(texts):
        assert by_id[k] == brute_force(words)
    assert by_id[300] == by_id[301] == ([], "")
    assert by_id[302] == ([(0, 7, 1)], "a a")
    assert by_id[None] == ([(0, 2000, 1)], "b")


def test_extensions_equal_direct_comparison():
    rng = np.random.default_rng(0)
    for k in range(60):
        symbols = np.tile(rng.integers(0, rng.integers(1, 5), 40), 4)[: rng.integers(1, 160)]
        n, grammar = len(symbols), Grammar(symbols)
        x, y = rng.integers(0, n + 1, (2, 40))
        x, y = x[x != y], y[x != y]
        for way in (1, -1):
            ahead = symbols if way > 0 else symbols[::-1]
            for a, b, length in zip(x, y, grammar.extend(x, y, way), strict=True):
                a, b = (a, b) if way > 0 else (n - a, n - b)
                left, right = ahead[a:], ahead[b:]
                size = min(len(left), len(right))
                assert length == np.append(left[:size] == right[:size], False).argmin()
