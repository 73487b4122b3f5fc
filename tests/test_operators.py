"""Operators checked against brute-force Python on small generated rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.jsonargs import parse_sql_string_list, sql_string_list
from tidemark.operators.multiset import multiset_difference, multiset_overlap, symmetric_changes
from tidemark.operators.replicate import replicate_rows

ROW = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.sampled_from([None, "a", "b", "A "]))
SCHEMA = "k int, s string"


def test_replicate_rows_splits_large_counts(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 7), (4, -2), (5, 10)], "id int, n int")
    out = replicate_rows(df, "n", chunk_rows=3)
    assert out.columns == ["id"]
    assert Counter(r.id for r in out.collect()) == Counter({2: 1, 3: 7, 5: 10})


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(ROW, max_size=12), right=st.lists(ROW, max_size=12))
def test_multiset_operations_match_counters(spark, left, right):
    a = spark.createDataFrame(left, SCHEMA)
    b = spark.createDataFrame(right, SCHEMA)
    ca, cb = Counter(left), Counter(right)
    diff = Counter(tuple(r) for r in multiset_difference(a, b, ["k", "s"]).collect())
    assert diff == ca - cb
    overlap = multiset_overlap(a, b, ["k", "s"]).first()
    assert overlap.left_rows == len(left)
    assert overlap.overlap_rows == sum((ca & cb).values())
    changes = Counter(tuple(r) for r in symmetric_changes(a, b, ["k", "s"]).collect())
    expected = Counter({(*k, "added"): v for k, v in (ca - cb).items()})
    expected.update({(*k, "removed"): v for k, v in (cb - ca).items()})
    assert changes == expected


LISTS = [
    ("'OP','FI'", ["OP", "FI"]),
    ("'MA' , 'RE'", ["MA", "RE"]),
    ("", []),
    ("   ", []),
    ("'O''BR'", ["O'BR"]),
    ("'op', 'op'", ["op", "op"]),
    ("'a,b','c'", ["a,b", "c"]),
    ("''", [""]),
]
BAD = ["'PR','HU", "OP,FI", "'OP' 'FI'", "'OP',", "'O'BR'"]


def test_code_lists_parse_the_same_on_both_sides(spark):
    df = spark.createDataFrame([(t,) for t, _ in LISTS] + [(t,) for t in BAD], "t string")
    parsed = {r.t: r.codes for r in df.select("t", sql_string_list(F.col("t")).alias("codes")).collect()}
    for text, codes in LISTS:
        assert parsed[text] == codes
        assert parse_sql_string_list(text) == codes
    for text in BAD:
        assert parsed[text] is None
        try:
            parse_sql_string_list(text)
        except ValueError:
            pass
        else:
            raise AssertionError(text)


KEYED = st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 2))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=st.lists(KEYED, max_size=10), delta=st.lists(KEYED, max_size=10))
def test_merge_laws(spark, history, delta):
    from tidemark.operators.merge import append_as_written, upsert

    h = spark.createDataFrame(history, "order_key int, qty int")
    d = spark.createDataFrame(delta, "order_key int, qty int")
    delta_keys = Counter(k for k, _ in delta if k is not None)
    appended = append_as_written(h, d).collect()
    assert len(appended) == len(delta) + sum(max(1, delta_keys[k] if k is not None else 0)
                                             for k, _ in history)
    upserted = upsert(h, d)
    got = Counter(tuple(r) for r in upserted.collect())
    expected = Counter(delta) + Counter(r for r in history if r[0] is None or r[0] not in delta_keys)
    assert got == expected
    # applying the delta again changes nothing for non-NULL keys
    again = Counter(tuple(r) for r in upsert(upserted, d).collect())
    assert Counter({r: n for r, n in again.items() if r[0] is not None}) == \
        Counter({r: n for r, n in got.items() if r[0] is not None})


def test_fraction_stripping_and_strict_parsing(spark):
    import pytest

    from tidemark.functions.timestamps import parse_whole_seconds, strip_fraction

    df = spark.createDataFrame([("2024-03-01 06:00:00",), ("2024-03-01 06:00:00.900",)], "t string")
    assert [r.s for r in df.select(strip_fraction(F.col("t")).alias("s")).collect()] == \
        ["2024-03-01 06:00:00", "2024-03-01 06:00:00"]
    bad = spark.createDataFrame([("2024-13-01 06:00:00",)], "t string")
    with pytest.raises(Exception):
        bad.select(parse_whole_seconds(F.col("t"))).collect()


def test_merges_agree_with_and_without_broadcast(spark):
    from tidemark.operators.merge import append_as_written, upsert

    # made-up rows with repeated and NULL keys
    h = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (None, 4), (3, 5)], "order_key int, qty int")
    d = spark.createDataFrame([(1, 9), (1, 9), (None, 8), (4, 7)], "order_key int, qty int")
    for merge, flag in [(upsert, "broadcast_keys"), (append_as_written, "broadcast_counts")]:
        small = Counter(tuple(r) for r in merge(h, d, **{flag: True}).collect())
        large = Counter(tuple(r) for r in merge(h, d, **{flag: False}).collect())
        assert small == large


def test_dimension_join_falls_back_to_a_shuffle_beyond_the_bound(spark):
    import contextlib
    import io

    from tidemark.operators.joins import join_dimension

    fact = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    dim = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z")], "k int, w string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = {}
        for bound in [10, 2]:
            joined = join_dimension(fact, dim, "k", max_broadcast_rows=bound)
            buf = io.StringIO()
            with contextlib.redirect_stdout(buf):
                joined.explain()
            plans[bound] = buf.getvalue()
            assert sorted(tuple(r) for r in joined.collect()) == [(1, "a", "x"), (2, "b", "y"), (2, "b", "z")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in plans[10]
    assert "BroadcastHashJoin" not in plans[2]
