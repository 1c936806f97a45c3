"""What the corpus pipeline drops, keeps and encodes; all texts and the words that mark toxic ones are made up."""

import os
import random
from collections import Counter

import pytest
import tiktoken

import corpus_pipeline
from fleetlens.llm import bpe

TOXIC = set(range(0, 300, 3))


@pytest.fixture(scope="module")
def corpus(spark, odd_docs, tmp_path_factory):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(400)]

    def text(i):
        body = draw.choices(words, k=draw.randint(40, 120))
        if i in TOXIC:
            body[10:10] = ["grobb", "you", "snarfle"]
        return " ".join(body)

    texts = {1000 + i: text(i) for i in range(300)}
    texts |= {2001: texts[1001].replace(" ", " \n"), 2002: texts[1002].upper()}  # an exact and a near copy
    rows = [(i, t, "en", f"s{i % 2}", None, None, None, None, None, None) for i, t in texts.items()]
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, odd_docs.schema).union(odd_docs)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1000 + i, int(i in TOXIC)) for i in range(300)], "doc_id long, toxic int") \
        .write.parquet(f"{root}/labels.parquet")
    return root


def test_toxic_documents_go_and_clean_ones_stay(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, corpus).collect()}
    clean = {1000 + i for i in range(300) if i not in TOXIC}
    assert len(clean - kept) <= 6 and len(kept & {1000 + i for i in TOXIC}) <= 3


def test_whole_pipeline_with_odd_rows(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    got = corpus_pipeline.run(spark, corpus)
    assert got.columns == [*docs.columns, "token_ids"]
    rows = got.collect()
    taken = Counter(r.doc_id for r in rows)
    # One id among the odd rows stands for two texts.
    assert max(Counter((r.doc_id, r.text) for r in rows).values()) <= 2
    assert sum(i >= 1000 for i in taken if i is not None) > 150
    assert not {2001, 2002} & set(taken) and len({1000 + i for i in TOXIC} & set(taken)) <= 3
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS))
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert all(r.token_ids == library.encode_ordinary(r.text or "") for r in rows)
