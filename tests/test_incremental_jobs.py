"""Tests for stateful incremental jobs, which must be idempotent and recover safely from interrupted runs."""

from __future__ import annotations

import json
from datetime import date

import pytest

from platewatch.plans.alerts import AlertTable, NotifiedSet, raise_alerts
from platewatch.plans.company_loads import load_companies
from platewatch.plans.enforcement_upsert import upsert_pages
from platewatch.plans.outbreak_snapshots import export_snapshot, merge_newest_snapshot
from platewatch.plans.page_ingest import fda_pages_audit, ingest_pages
from platewatch.sources.feeds import Feeds
from platewatch.sources.formats import Csv
from platewatch.sources.schemas import OUTBREAK_SCHEMA
from platewatch.storage.versions import VersionedTable
from tests.comparing import assert_same_rows
from tests.feed_files import make_food_recall, page, write_feeds, write_rows


def make_class_i_recall(recall_number: str) -> dict:
    return make_food_recall(recall_number, classification="Class I")


def collect_recall_numbers(df) -> list[str]:
    return sorted(row.RecallNumber for row in df.collect())


def test_ingest_quarantines_invalid_input_and_exports_csv(spark, tmp_path):
    # The truncated page is synthetic test data.
    pages = [
        page(
            1,
            make_food_recall("A", city="first"),
            make_food_recall(""),
            make_food_recall("A", city="second"),
        ),
        {
            "page_id": 2,
            "file_name": "cut.json",
            "body": '{"results": [{"recall_number": "B"}',
        },
        page(3),
    ]
    ingested_df = ingest_pages(
        spark, write_feeds(tmp_path, fda_pages=pages), str(tmp_path / "out")
    )
    assert ingested_df.select("city", "recall_initiation_date").collect() == [
        ("first", date(2020, 1, 15))
    ]
    assert_same_rows(
        Csv().read(
            spark, str(tmp_path / "out/enforcement_csv"), dict(ingested_df.dtypes)
        ),
        ingested_df,
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out/set_aside")).select(
        "file_name", "problem"
    )
    assert_same_rows(
        rejected_df, [("page_1.json", "unnumbered"), ("cut.json", "corrupt")]
    )


class TestAlerts:
    def test_each_recall_alerts_once_across_runs(self, spark, tmp_path):
        dirs = str(tmp_path), str(tmp_path / "state"), str(tmp_path / "alerts")
        write_rows(
            tmp_path / "fda_pages.parquet",
            "fda_pages",
            [page(1, make_class_i_recall("A"), make_food_recall("B"))],
        )
        assert collect_recall_numbers(raise_alerts(spark, *dirs)) == ["A"]
        assert collect_recall_numbers(raise_alerts(spark, *dirs)) == []
        write_rows(
            tmp_path / "fda_pages.parquet",
            "fda_pages",
            [page(2, make_class_i_recall("A"), make_class_i_recall("C"))],
        )
        assert collect_recall_numbers(raise_alerts(spark, *dirs)) == ["C"]
        assert collect_recall_numbers(AlertTable(spark, dirs[2]).read()) == ["A", "C"]
        assert (
            collect_recall_numbers(
                raise_alerts(spark, *dirs[:2], str(tmp_path / "other_alerts"))
            )
            == []
        )

    def test_alerts_on_page_with_mixed_type_array_and_duplicate_key(
        self, spark, tmp_path
    ):
        results_json = json.dumps(
            [
                "x",
                json.dumps(make_class_i_recall("SPELT OUT")),
                [make_class_i_recall("NESTED")],
                None,
                make_class_i_recall("A"),
            ]
        )
        input_dir = write_feeds(
            tmp_path,
            fda_pages=[
                {"body": '{"meta": {"a": 1, "a": 2}, "results": ' + results_json + "}"}
            ],
        )
        assert fda_pages_audit(spark, input_dir).select(
            "Status", "RecordCount"
        ).collect() == [("wrapped", 1)]
        assert collect_recall_numbers(
            raise_alerts(
                spark, input_dir, str(tmp_path / "state"), str(tmp_path / "alerts")
            )
        ) == ["A"]

    def test_run_persists_only_new_alerts(self, spark, tmp_path, monkeypatch):
        original_add, saved_batches = NotifiedSet.add, []
        monkeypatch.setattr(
            NotifiedSet,
            "add",
            lambda *args: (
                saved_batches.append(collect_recall_numbers(args[1])),
                original_add(*args),
            ),
        )
        for recall_number in "ABB":
            write_rows(
                tmp_path / "fda_pages.parquet",
                "fda_pages",
                [page(1, make_class_i_recall(recall_number))],
            )
            raise_alerts(
                spark, str(tmp_path), str(tmp_path / "state"), str(tmp_path / "alerts")
            )
        assert saved_batches == [["A"], ["B"]]

    @pytest.mark.parametrize(
        ("owner", "step"), [(AlertTable, "raise_new"), (NotifiedSet, "add")]
    )
    def test_alerts_exactly_once_after_failure_before_either_write(
        self, spark, tmp_path, monkeypatch, owner, step
    ):
        def simulate_failure(*_args):
            raise InterruptedError

        input_dir = write_feeds(
            tmp_path,
            fda_pages=[page(1, make_class_i_recall("A"), make_class_i_recall("OLD"))],
            notified_recalls=[{"recall_number": "OLD"}],
        )
        state_dir = str(tmp_path / "state")
        alerts_dir = str(tmp_path / "alerts")
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(owner, step, simulate_failure)
            raise_alerts(spark, input_dir, state_dir, alerts_dir)
        raise_alerts(spark, input_dir, state_dir, alerts_dir)
        assert collect_recall_numbers(AlertTable(spark, alerts_dir).read()) == ["A"]
        assert collect_recall_numbers(
            NotifiedSet(
                state_dir, Feeds(spark, input_dir).read("notified_recalls")
            ).read()
        ) == ["A", "OLD"]


def test_upsert_pages_is_idempotent(spark, tmp_path):
    input_dir = write_feeds(
        tmp_path,
        fda_enforcement=[
            make_food_recall("A", city="old"),
            make_food_recall("B", city="same"),
            make_food_recall("C"),
        ],
        fda_pages=[
            page(
                1,
                make_food_recall("A"),
                make_food_recall("B", city="same"),
                make_food_recall("D"),
            )
        ],
    )
    first_df = upsert_pages(spark, input_dir, str(tmp_path / "table"))
    second_df = upsert_pages(spark, input_dir, str(tmp_path / "table"))
    assert_same_rows(
        first_df.select("recall_number", "change"),
        zip("ABCD", ["updated", "unchanged", "kept", "inserted"]),
    )
    assert {row.change for row in second_df.collect()} == {"unchanged", "kept"}
    assert_same_rows(second_df.drop("change"), first_df.drop("change"))


def test_small_upserts_do_not_rewrite_base_files(spark, tmp_path):
    base_rows = [make_food_recall(f"F-{i}", city=f"town {i**3}") for i in range(20_000)]
    for city in ("first", "second"):
        input_dir = write_feeds(
            tmp_path,
            fda_enforcement=base_rows,
            fda_pages=[page(1, make_food_recall("F-7", city=city))],
        )
        result_df = upsert_pages(spark, input_dir, str(tmp_path / "table"))
    assert result_df.filter("change <> 'kept'").select("city", "change").collect() == [
        ("second", "updated")
    ]
    assert result_df.count() == len(base_rows)
    assert [
        path.name.split("-")[1] for path in sorted((tmp_path / "table").iterdir())
    ] == ["whole", "added", "added"]


def test_company_surrogate_keys_are_stable_across_loads(spark, tmp_path):
    def run_load(load_number: int, *firms: str):
        recalls = [make_food_recall("F", recalling_firm=firm) for firm in firms]
        input_dir = write_feeds(tmp_path / str(load_number), fda_enforcement=recalls)
        companies_df = load_companies(
            spark, input_dir, str(tmp_path / "table"), load_number
        )
        return companies_df.select("CompanyKey", "CompanyName", "LoadNumber")

    run_load(1, "Zeta", "Bolt")
    expected = [(1, "Zeta", 1), (2, "Bolt", 1), (3, "Acme", 2)]
    assert_same_rows(run_load(2, "Acme", "Bolt"), expected)
    assert_same_rows(run_load(3, "Acme", "Bolt"), expected)


def make_outbreak(snapshot_date: str, cdcid: str, **fields: str) -> dict:
    return {"file_name": f"cdc_nors_{snapshot_date}.json", "cdcid": cdcid, **fields}


def test_snapshot_export_overwrites_only_its_run_date(spark, tmp_path):
    output_dir = tmp_path / "out"

    def run_export(day: int, *years: str) -> None:
        outbreaks = [
            make_outbreak("2026-01-01", "1", onset_year=year) for year in years
        ]
        export_snapshot(
            spark,
            write_feeds(tmp_path, cdc_outbreaks=outbreaks),
            str(output_dir),
            date(2026, 2, day),
        )

    def read_onset_years(day: int) -> list[str]:
        part_files = sorted(output_dir.glob(f"outbreaks_2026-02-0{day}/part-*"))
        return [
            json.loads(line)["onset_year"]
            for path in part_files
            for line in path.read_text().splitlines()
        ]

    run_export(1, "2011")
    assert not output_dir.exists()
    run_export(2, "2015")
    run_export(3, "2016")
    run_export(3, "2012", "2020", "2011", "2014")
    assert (read_onset_years(2), read_onset_years(3)) == (
        ["2015"],
        ["2020", "2014", "2012"],
    )
    assert (
        spark.read.json(str(output_dir / "outbreaks_2026-02-03_profile"))
        .filter("Period = 'Total'")
        .first()
        .Records
        == 3
    )


def test_merge_syncs_outbreak_table_to_latest_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), OUTBREAK_SCHEMA)
    old_rows = [
        make_outbreak("2025-01-01", "gone"),
        make_outbreak("2025-01-01", "revised"),
        make_outbreak("2025-01-01", "same"),
    ]
    new_rows = [
        make_outbreak("2026-01-01", "new"),
        make_outbreak("2026-01-01", "revised", state=""),
        make_outbreak("2026-01-01", "same"),
    ]
    merge_newest_snapshot(
        spark, write_feeds(tmp_path / "1", cdc_outbreaks=old_rows), table.folder
    )
    input_dir = write_feeds(tmp_path / "2", cdc_outbreaks=old_rows + new_rows)

    changes_df = merge_newest_snapshot(spark, input_dir, table.folder).select(
        "OutbreakID", "Change"
    )
    assert dict(changes_df.collect()) == {
        "gone": "deleted",
        "new": "inserted",
        "revised": "updated",
        "same": "unchanged",
    }
    assert_same_rows(
        table.read().select("cdcid", "state"),
        [("new", None), ("revised", ""), ("same", None)],
    )

    parts_before = table.parts()
    assert {
        row.Change
        for row in merge_newest_snapshot(spark, input_dir, table.folder).collect()
    } == {"unchanged"}
    assert table.parts() == parts_before
