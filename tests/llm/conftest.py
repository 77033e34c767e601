import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, part int, level int, a long"


def made_up_texts(seed=1):
    """Invented texts by doc_id: prose, exact and near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage = prose(60)
    texts = [None, "", " \n\t ", "One", "one two", "ONE  two", "ab " * 500, prose(9000)]
    texts += [prose(rng.randrange(5, 200)) for _ in range(40)]
    base = prose(150)
    for k in range(20):
        words = base.split()
        words[k * 7] = "changed"
        texts += [" ".join(words), base.upper() if k % 2 else base]
        texts.append(f"{prose(k * 3)}\n{passage}. {prose(40 - k)}")
    return dict(enumerate(texts, 10))


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table, with columns whose names operators use themselves."""
    rows = [(i, t, "xx", None if i % 7 == 0 else f"s{min(i % 5, 3)}", 0, "r", 1, 2, 3) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
