"""Chats read back from their formatted text, and vector searches against brute force."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from logbeam.llm import chat_format, queries, top_k, vector_tree


def test_chats_come_back_from_their_formatted_text(spark):
    r = random.Random(3)
    # Made-up turns out of the very strings that mark turns.
    bits = ["### ", "</turn>", "\\", "\n", " ", "Assistant:", "é", "\U0001f600", "#", "<", "/turn>", "%zz"]
    text = lambda: None if r.random() < 0.1 else "".join(r.choice(bits) for _ in range(r.randint(0, 9)))
    rows = [(c, t, r.choice(["user", "assistant", "a\n### </turn>\\", None]), text())
            for c in range(400) for t in range(r.randint(1, 4))]
    formatted = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {x.conv_id: x for x in chat_format.chat_digests(formatted).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c in range(400):
        turns = [(role or "", text or "") for i, _, role, text in rows if i == c]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert (got[c].n_turns, got[c].loss_chars, got[c].loss_sha256) == (len(turns), len(learned), sha(learned))
        assert got[c].turns_sha256 == sha("".join(f"{role}\n{t}\n" for role, t in turns))


def vectors(spark, n=700):
    r = np.random.default_rng(1)
    made = r.normal(size=(n, 12)).round(3)
    made[50:150] = made[50]  # many copies, so many ties
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [None, [], [None, 1.0], [float("nan")], [float("inf")], [0.0] * 12, [5.0]]
    table = spark.createDataFrame(rows + [(n + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    return table, np.vstack([made, np.zeros(12), np.eye(12)[0] * 5]), [*range(n), n + 5, n + 6]


def brute(matrix, ids, every, k):
    out = {}
    for i, query in zip(ids, matrix):
        if i % every == 0:
            scores = sorted((-float((query * v).sum()), j) for j, v in zip(ids, matrix) if j != i)
            out[i] = [j for _, j in scores[:k]]
    return out


def found(df):
    out = {}
    for row in df.orderBy("query_id", "rank").collect():
        out.setdefault(row.query_id, []).append(row.vec_id)
    return out


def test_exact_search_over_many_tiles(spark):
    table, matrix, ids = vectors(spark)
    matrix, ids = np.insert(matrix, 700, 0, axis=0), [*ids[:700], 701, *ids[700:]]  # the empty vector
    whole = table.filter(top_k.is_finite_vector("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * 64).cast("double")).alias("vector"))
    got = found(top_k.exact_top_k(whole, F.col("vec_id") % 5 == 0, 10, vector_rows=30, query_rows=50))
    assert got == brute(np.floor(matrix * 64), ids, 5, 10)
    assert found(top_k.exact_top_k(whole.limit(0), F.lit(True), 10)) == {}


def test_exact_search_of_empty_and_huge_vectors(spark, tmp_path):
    rows = [(0, [1.0, -0.5]), (1, []), (2, [1e17, 0.0]), (3, [-1e300, 0.0]), (4, [0.0001, 3.0]), (5, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [(r.vec_id, r.score) for r in queries.best_inner_products(spark, str(tmp_path)).orderBy("rank").collect()]
    assert got == [(2, 2**63 - 1), (1, 0), (4, -512 * 3072), (3, -(2**63))]


def test_tree_search_finds_nearly_all_neighbours(spark):
    table, matrix, ids = vectors(spark)
    want = brute(matrix, ids, 5, 10)
    want = {q: w for q, w in want.items() if q != 705}  # the zero vector takes no part
    for group_rows in (40, 1000):  # leaves in parts, leaves together
        got = found(vector_tree.nearest_neighbours(spark, table, F.col("vec_id") % 5 == 0, 10, group_rows=group_rows))
        assert got.keys() == want.keys()
        assert np.mean([len({*got[q]} & {*want[q]}) / 10 for q in want]) >= 0.9
    assert found(vector_tree.nearest_neighbours(spark, table.limit(0), F.lit(True))) == {}


def test_small_leaves_share_groups_and_large_ones_fill_several():
    assert vector_tree.leaf_groups({3: 10, 4: 85, 5: 6, 9: 250, 12: 1}, 100) == (
        {3: (0, 1), 4: (0, 1), 5: (1, 1), 9: (2, 3), 12: (5, 1)}, 6)
