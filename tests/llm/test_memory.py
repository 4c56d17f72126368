import os
import weakref

from llm import memory
from llm.transducer import transducer


def test_token_machines_go_when_other_work_runs():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    machine = weakref.ref(transducer(path))
    memory.give_back(kept=False)
    assert machine() is not None and transducer(path) is machine()
    memory.give_back()
    assert machine() is None
