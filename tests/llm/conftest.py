"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import os
import random

import pytest

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "sé", "TA") for b in ("n", "rt", "x1", "ö")]
SCHEMA = "doc_id long, text string, lang string, kept string, spans int, n_words string"


def _texts() -> dict[int, str | None]:
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, base, long = prose(60), prose(120), prose(6000)
    words = base.split(" ")
    return {
        0: None, 1: "", 2: " \t\n", 3: "one", 4: "one", 5: base, 6: base, 7: base.upper(), 8: " ".join([*words[:60], "other", *words[61:]]),
        9: f"{prose(30)} {passage} {prose(30)}", 10: f"{passage}\n{prose(40)}", 11: f"{prose(10)} {passage}", 12: long, 13: f"{long} {passage}",
        14: "same " * 90, 15: "a&b | c ## <d>\n" * 9, 16: f"{passage} {prose(25)} {passage}", 17: "日本語 " * 80, 18: prose(200),
    }


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return _texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts, over several partitions, with columns named like results of the operators."""
    return spark.createDataFrame([(i, t, None, "x", 1, "y") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
