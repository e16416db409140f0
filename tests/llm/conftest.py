import os
import random

import pytest


@pytest.fixture(scope="session")
def model() -> bytes:
    from tutorlake.llm.pieces import model_bytes

    return model_bytes(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up texts: passages that repeat, copies, near copies, and odd rows."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 6))) for _ in range(400)]

    def prose(n):
        return " ".join(rnd.choice(words) for _ in range(n))

    shared = prose(60)
    rows = [(i, f"{prose(rnd.randint(0, 90))} {shared if i % 3 == 0 else ''}\n{prose(20)}") for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(10)] + [(200 + i, rows[i][1] + " end") for i in range(10)]
    rows += [(300, None), (301, ""), (302, " \t\n "), (303, "one"), (304, "same " * 500), (305, "x" * 50_000),
             (306, "Licensed under the Apache License, Version 2.0. All rights reserved.  ▁ \x00")]
    return spark.createDataFrame([(i, t, f"source {i % 4}") for i, t in rows], "doc_id long, text string, digest string")
