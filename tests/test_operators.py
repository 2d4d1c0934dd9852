"""Test DataFrame operators against brute-force results, including skewed keys and many partitions."""

from __future__ import annotations

import random
from itertools import accumulate, chain

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    sort_array,
    spark_partition_id,
)

from platewatch.concurrency import LazyResult, run_concurrently
from platewatch.functions.columns import select_exprs
from platewatch.operators.changes import diff_by_key
from platewatch.operators.code_maps import CodeMaps
from platewatch.operators.components import connected_components
from platewatch.operators.keywords import KeywordRules
from platewatch.operators.lookup import (
    Lookup,
    broadcast_limit,
    join_lookups,
    replace_known_keys,
)
from platewatch.operators.numbering import (
    PositionIndex,
    number_by_position,
    with_row_numbers,
    with_exclusive_running_total,
)
from tests.comparing import assert_zstd_parquet, assert_same_rows


def table(spark, **columns: list):
    return spark.createDataFrame(pa.table(columns))


def largest_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("many_partitions")
class TestNumbering:
    def test_numbers_rows_in_sort_order_from_start_value(self, spark):
        names = [f"name {i}" for i in range(500)]
        numbered_df = with_row_numbers(
            table(spark, name=names), "key", ["name"], start=10
        )
        assert_same_rows(
            numbered_df,
            [(name, key) for key, name in enumerate(sorted(names), start=10)],
        )

    def test_wide_mode_assigns_same_numbers_and_uses_zstd_parquet(self, spark):
        names = [f"name {i}" for i in range(500)]
        numbered_df = with_row_numbers(
            table(spark, name=names), "key", ["name"], start=10, wide=True
        )
        assert_same_rows(
            numbered_df,
            [(name, key) for key, name in enumerate(sorted(names), start=10)],
        )
        assert_zstd_parquet(numbered_df)

    def test_duplicate_rows_get_unique_numbers(self, spark):
        numbered_df = with_row_numbers(
            table(spark, name=["same"] * 5).repartition(20), "key"
        )
        assert_same_rows(numbered_df, [("same", key) for key in range(1, 6)])

    def test_supports_dense_sparse_and_negative_positions(self, spark):
        rng = random.Random(0)
        positions = {
            -(2**63),
            2**63 - 1,
            *range(-5000, 5000),
            *(rng.randrange(2**62) for _ in range(300)),
        }
        rows = sorted(
            (section, position) for section in (0, 1) for position in positions
        )
        source_df = table(
            spark, section=[row[0] for row in rows], position=[row[1] for row in rows]
        ).repartition(5)
        numbered_df = number_by_position(source_df, "key", ["section", "position"])
        assert_same_rows(
            numbered_df, [(*row, key) for key, row in enumerate(rows, start=1)]
        )

    def test_left_joins_side_tables_by_position(self, spark):
        source_df = spark.range(20_000).selectExpr(
            "id % 2 AS section", "id DIV 2 AS place"
        )
        every_third_df = source_df.filter("place % 3 = 0").selectExpr(
            "*", "place + section AS third"
        )
        last_section_df = source_df.filter("section = 1").selectExpr(
            "*", "-place AS late"
        )
        numbered_df = PositionIndex(source_df, ["section", "place"]).number(
            source_df, "key", beside=[every_third_df, last_section_df]
        )
        expected = [
            (
                10_000 * section + position + 1,
                None if position % 3 else position + section,
                -position if section else None,
            )
            for section in (0, 1)
            for position in range(10_000)
        ]
        assert_same_rows(numbered_df.select("key", "third", "late"), expected)

    def test_batches_cover_each_row_once_and_preserve_row_numbers(self, spark):
        positions = [-(2**63), *range(-90_000, 90_000, 1024), 2**63 - 1]
        rows = [(section, position) for section in (0, 1, 2) for position in positions]
        source_df = table(
            spark, section=[row[0] for row in rows], position=[row[1] for row in rows]
        ).repartition(5)
        index = PositionIndex(source_df, ["section", "position"])
        batches = [
            index.number(source_df.filter(predicate), "key").collect()
            for predicate in index.runs(140)
        ]
        assert len(batches) == 4 and max(map(len, batches)) < 144
        assert_same_rows(
            chain(*batches), [(*row, key) for key, row in enumerate(rows, start=1)]
        )

    def test_null_position_raises(self, spark):
        with pytest.raises(PySparkException, match="position is null in 1 rows"):
            number_by_position(table(spark, position=[1, None]), "key", ["position"])

    @pytest.mark.parametrize("unit", [1, 0.5])
    def test_exclusive_running_total(self, spark, unit):
        weights = [i * unit for i in range(300, 0, -1)]
        totals_df = with_exclusive_running_total(
            table(spark, weight=weights), "before", "weight", [desc("weight")]
        )
        assert_same_rows(totals_df, zip(weights, accumulate(weights, initial=0)))


class TestLookUp:
    @pytest.fixture
    def joined(self, spark):
        """Return a callable that joins skewed rows (1/3 one hot key, 1/3 null) to a lookup missing some keys."""
        skewed_df = spark.range(30_000).selectExpr(
            "id", "CASE WHEN id < 10000 THEN 7 WHEN id < 20000 THEN id END AS key"
        )
        lookup_df = spark.range(15_000).selectExpr(
            "id AS key", "concat('name ', id) AS name"
        )
        return lambda: join_lookups(
            skewed_df, Lookup(lookup_df, ["key"]), spread_by=["id"]
        ).select("id", "name")

    EXPECTED = [
        (n, "name 7" if n < 10_000 else f"name {n}" if n < 15_000 else None)
        for n in range(30_000)
    ]

    def test_small_lookup_is_broadcast(self, joined, capsys):
        joined().explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        assert_same_rows(joined(), self.EXPECTED)

    def test_large_lookup_uses_shuffle_join_with_salted_hot_keys(
        self, joined, set_conf, capsys
    ):
        set_conf({"spark.sql.autoBroadcastJoinThreshold": "100k"})
        set_conf(
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "32",
            }
        )
        joined().explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert_same_rows(joined(), self.EXPECTED)
        assert largest_partition_share(joined()) < 0.1

    @pytest.mark.parametrize("hashes_collide", [False, True])
    def test_replaces_known_keys_regardless_of_hash_collisions(
        self, spark, set_conf, monkeypatch, hashes_collide
    ):
        set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        if hashes_collide:
            monkeypatch.setattr(
                "platewatch.operators.lookup._key_hash",
                lambda lookup: f"xxhash64({lookup.on[0]}) % 7",
            )
        source_df = spark.range(300).selectExpr(
            "id", "concat('name ', id % 100) AS name"
        )
        lookup_df = spark.range(100).selectExpr(
            "concat('name ', id) AS name", "id AS key"
        )
        result_df = replace_known_keys(
            source_df, Lookup(lookup_df, ["name"]), spread_by=["id"]
        )
        assert_same_rows(result_df, [(i, i % 100) for i in range(300)])

    @pytest.mark.parametrize(
        ("setting", "limit"),
        [("-1", -1), ("123b", 123), ("10MB", 10 << 20), ("1g", 1 << 30)],
    )
    def test_parses_broadcast_threshold_units(self, spark, set_conf, setting, limit):
        set_conf({"spark.sql.autoBroadcastJoinThreshold": setting})
        assert broadcast_limit(spark) == limit


def test_diff_avoids_full_outer_join_for_small_incoming_batch(spark, capsys):
    stored_df = spark.range(5_000_000).selectExpr("id", "'stored' AS text")
    incoming_df = table(spark, id=[-1, 1, 2], text=["stored", "stored", None])
    changes_df = diff_by_key(stored_df, incoming_df, "id", when_absent="kept")
    changes_df.explain()
    assert "FullOuter" not in capsys.readouterr().out
    expected_counts = {"inserted": 1, "unchanged": 1, "updated": 1, "kept": 4_999_998}
    assert dict(changes_df.groupBy("change").count().collect()) == expected_counts


def matches_keyword_brute_force(text: str, keyword: str, whole_words: bool) -> bool:
    padded = f" {text.lower()} "
    offsets = [
        i for i in range(1, len(padded) - len(keyword)) if padded.startswith(keyword, i)
    ]
    whole_word_offsets = [
        i
        for i in offsets
        if not padded[i - 1].isalnum() and not padded[i + len(keyword)].isalnum()
    ]
    return bool(whole_word_offsets if whole_words else offsets)


@pytest.mark.parametrize("most_compiled", [1000, 0], ids=["automaton", "join"])
@pytest.mark.parametrize("whole_words", [False, True], ids=["anywhere", "whole words"])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(seed=st.integers())
def test_keyword_hits_match_brute_force(spark, most_compiled, whole_words, seed):
    rng = random.Random(seed)
    keywords = [
        "",
        *("".join(rng.choices("abé1 (.|🚫", k=rng.randint(1, 3))) for _ in range(60)),
    ]
    texts = sorted(
        {
            "".join(rng.choices("aAbÉ1 (.|🚫\x00", k=rng.randrange(20)))
            for _ in range(200)
        }
    )
    keywords += [text.lower()[2:11] for text in texts[::10]]
    num_rules = len(keywords)
    rules_df = table(
        spark,
        rule_id=list(range(num_rules)),
        rule_set=["set"] * num_rules,
        keyword=keywords,
        label=keywords,
    )
    hits_df = KeywordRules(rules_df, most_compiled).with_hits(
        table(spark, text=[*texts, *texts[:5], None]),
        "text",
        "hits",
        whole_words=whole_words,
    )
    for text, rule_ids in hits_df.select("text", "hits.rule_id").collect():
        matches = [
            text is not None and matches_keyword_brute_force(text, keyword, whole_words)
            for keyword in keywords
        ]
        assert (rule_ids or []) == [
            rule_id for rule_id in range(num_rules) if matches[rule_id]
        ], repr(text)


@pytest.mark.parametrize(
    ("fillers", "most_compiled"),
    [(0, 99), (50, 99), (0, 0)],
    ids=["case", "automaton", "join"],
)
def test_lowest_rule_id_wins_regardless_of_keyword_position(
    spark, fillers, most_compiled
):
    keywords = [
        "nut",
        "it's ${x}\\",
        "butter",
        *(f"filler {i}" for i in range(fillers)),
    ]
    rule_ids = list(range(len(keywords), 0, -1))
    rules_df = table(
        spark,
        rule_id=rule_ids,
        rule_set=["set"] * len(rule_ids),
        keyword=keywords,
        label=keywords,
    )
    expected = {
        "Peanut BUTTER": "butter",
        "donut": "nut",
        "nut, it's ${x}\\": "it's ${x}\\",
        "water": None,
        None: None,
    }
    result_df = KeywordRules(rules_df, most_compiled).with_winner(
        table(spark, text=list(expected)), "text", "winner"
    )
    assert dict(result_df.collect()) == expected


def test_shared_keyword_prefix_does_not_cause_join_explosion(spark):
    # Joining texts to rules on the first word alone would produce ten billion rows.
    rules_df = select_exprs(
        spark.range(100_000),
        rule_id="id",
        rule_set="'food'",
        keyword="'smoked fish ' || id || ','",
    )
    texts_df = rules_df.selectExpr("rule_id AS wanted", "keyword || ' 2 oz' AS text")
    hits_df = KeywordRules(rules_df.withColumn("label", col("keyword"))).with_hits(
        texts_df, "text", "hits"
    )
    assert hits_df.filter("hits.rule_id = array(wanted)").count() == 100_000


def test_empty_rule_set_returns_no_hits(spark):
    rules = KeywordRules(
        table(spark, rule_id=[1], rule_set=["other"], keyword=["a"], label=["A"])
    )
    assert (
        rules.of("set").with_hits(table(spark, text=["a"]), "text", "hits").first().hits
        == []
    )


@pytest.mark.parametrize("most_inlined", [1000, 0], ids=["inlined", "join"])
def test_duplicate_codes_resolve_to_lowest_entry_id(spark, most_inlined):
    entries_df = table(
        spark,
        entry_id=[3, 2, 1, 0],
        map_name=list("mmmx"),
        code=list("aaAb"),
        mapped=list("3210"),
    )
    maps = CodeMaps(entries_df, most_inlined)
    codes_df = table(spark, code=["a", "A", "b", None])
    unmapped = [("b", None), (None, None)]
    assert_same_rows(
        maps.translate(codes_df, "m", "code", "to"), [("a", "2"), ("A", "1"), *unmapped]
    )
    assert_same_rows(
        maps.translate(codes_df, "m", "code", "to", any_case=True),
        [("a", "1"), ("A", "1"), *unmapped],
    )


@pytest.mark.parametrize("edges_at_once", [40, 100_000])
def test_connected_components_of_long_chain_star_and_pairs(spark, edges_at_once):
    groups = [
        list(range(1500)),
        list(range(2000, 3000)),
        *([n, n + 1] for n in range(4000, 4100, 2)),
    ]
    edges = (
        [(n, n + 1) for n in groups[0][:-1]]
        + [(2000, n) for n in groups[1]]
        + [tuple(pair) for pair in groups[2:]]
    )
    random.Random(0).shuffle(edges)
    components_df = connected_components(
        table(spark, a=[a for a, _ in edges], b=[b for _, b in edges]), edges_at_once
    )
    members = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in members) == groups
    assert all(component in nodes for component, nodes in members)


def test_concurrent_callers_share_one_result(spark):
    lazy_result = LazyResult(object)
    results = run_concurrently(spark, {str(caller): lazy_result for caller in range(5)})
    assert len(set(results.values())) == 1


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": lambda: 1, "failing": lambda: 1 / 0})
