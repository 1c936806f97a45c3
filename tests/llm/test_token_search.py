"""Tokens counted and found in stored shards, against the tokenizer library; the texts are made up."""

import os

from fleetlens.llm import token_search, token_store


def test_tokens_are_counted_and_found_over_all_shards(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_store, "SHARD_TOKENS", 300)
    monkeypatch.setattr(token_search, "BATCH", 7)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER))
    strings = {i: " ".join(["the"] * (i % 5) + [f"word {i}"] * (i % 7)) for i in range(200)} | {None: "the last", 500: None}
    path = f"file://{tmp_path}/shards"
    token_store.write_shards(spark.createDataFrame(list(strings.items()), "doc_id long, text string").repartition(3), path)
    coded = {i: [*library.encode(s or "", add_special_tokens=False).ids, 0] for i, s in strings.items()}
    asked = [0, coded[1][0], coded[6][-2], coded[6][-2], 49_000, 1 << 30]
    want = sorted((i or -1, t, k) for i, ids in coded.items() for k, t in enumerate(ids) if t in asked)
    got = token_search.find_tokens(spark, path, asked, "id").collect()
    assert sorted((r.id or -1, r.token, r.position) for r in got) == want
    counts = {r.token: r["count"] for r in token_search.count_tokens(spark, path, asked).collect()}
    assert counts == {t: sum(x[1] == t for x in want) for t in asked} and counts[0] == len(strings)
