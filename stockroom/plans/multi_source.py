"""Incremental load of multiple sources in one run, each with its own watermark and quality gate."""

from pyspark.sql import DataFrame

from stockroom.functions.times import time_literal, utc_now
from stockroom.operators.frames import derive, lookup_join, upsert
from stockroom.operators.gate import check_ids
from stockroom.operators.watermarks import with_watermarks
from stockroom.plans.control import load_control_table, write_changes
from stockroom.session import checkpoint, checkpoint_and_measure
from stockroom.sources.warehouse import Change, Warehouse

RAW_EXTRACTS = "raw.extracts"
# Highest stored id per source. It exceeds the watermark only after the watermark has been rewound.
STORED_IDS = "control.stored_extract_ids"
_STORED_ID_TYPES = {"table_name": "string", "stored_id": "bigint"}


def load_sources(warehouse: Warehouse, extracts_df: DataFrame) -> DataFrame:
    """Append the new rows of every source that passes the quality gate, and advance those sources' watermarks.

    A failing source loads no rows, keeps its watermark and doesn't block the others. The
    number of Spark jobs doesn't depend on the number of sources. Returns each ``table_name`` with
    its ``outcome`` (``no_new_data``, ``null_id``, ``duplicate_id`` or ``loaded``) and ``old_watermark``.
    """

    def load_extracts(change: Change) -> DataFrame:
        control_df = load_control_table(change)
        new_df = checkpoint(
            with_watermarks(extracts_df, control_df).where(
                "id > watermark OR id IS NULL"
            )
        )
        stored_ids_df = change.read(STORED_IDS, if_absent=_STORED_ID_TYPES)
        checks_df, source_counts = checkpoint_and_measure(
            check_ids(new_df, ["table_name", "watermark"]).join(
                stored_ids_df, "table_name", "left"
            ),
            loadable="count_if(passed)",
            rewound="count_if(passed AND stored_id > watermark)",
        )
        passed_df = checks_df.where("passed")
        if source_counts["rewound"]:
            _delete_reloaded_rows(change, passed_df)
        if source_counts["loadable"]:
            rows = lookup_join(
                new_df.drop("watermark"),
                passed_df.select("table_name"),
                ["table_name"],
                "left_semi",
            )
            change.append(RAW_EXTRACTS, rows)
            max_ids_df = passed_df.selectExpr("table_name", "max_id AS stored_id")
            change.replace(
                STORED_IDS, upsert(stored_ids_df, max_ids_df, ["table_name"])
            )
            write_changes(change, _build_watermark_changes(passed_df))
        return _build_load_outcomes(
            with_watermarks(extracts_df.select("table_name").distinct(), control_df),
            checks_df,
        )

    return warehouse.apply(load_extracts)


def _delete_reloaded_rows(change: Change, passed_df: DataFrame) -> None:
    stored_df = lookup_join(
        change.read(RAW_EXTRACTS),
        passed_df.select("table_name", "watermark"),
        ["table_name"],
    )
    change.replace(
        RAW_EXTRACTS,
        stored_df.where("watermark IS NULL OR id <= watermark").drop("watermark"),
    )


def _build_watermark_changes(passed_df: DataFrame) -> DataFrame:
    null_columns = dict.fromkeys(["change_id", "run_id", "status"], "NULL")
    return derive(
        passed_df,
        last_processed_id="max_id",
        changed_at=time_literal(utc_now()),
        **null_columns
    )


def _build_load_outcomes(sources_df: DataFrame, checks_df: DataFrame) -> DataFrame:
    return sources_df.join(
        checks_df.drop("watermark"), "table_name", "left"
    ).selectExpr(
        "table_name",
        """CASE
            WHEN row_count IS NULL THEN 'no_new_data'
            WHEN null_ids > 0 THEN 'null_id'
            WHEN duplicate_ids > 0 THEN 'duplicate_id'
            ELSE 'loaded'
        END AS outcome""",
        "watermark AS old_watermark",
    )
