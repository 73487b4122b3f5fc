"""The spark-submit entry points run the jobs from a table folder and one JSON argument."""

from collections import Counter

import pytest

from tidemark.jobs import main
from tidemark.plans.employee_export import read_export
from tidemark.plans.order_refresh import (
    incremental_refresh,
    load_order_inputs,
    read_snapshot,
    run_cutoff,
)


def test_order_refresh_from_argument_equals_watermark_run(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    prefix = str(tmp_path / "orders_flat_")
    text = run_cutoff(load_order_inputs(spark, base))
    main(["order-refresh", base, prefix, '{"extract_date": "%s"}' % text, "--run-date", "2025-12-26"])
    by_argument = read_snapshot(spark, prefix + "2025-12-26")
    by_watermark = incremental_refresh(spark, base, prefix=str(tmp_path / "wm_"))
    assert Counter(by_argument.collect()) == Counter(by_watermark.collect())


def test_order_refresh_needs_an_argument_or_the_watermark(spark, data_root, tmp_path):
    with pytest.raises(SystemExit):
        main(["order-refresh", f"{data_root}/sf0.001", str(tmp_path / "p_")])


def test_employee_export_cli(spark, data_root, tmp_path):
    out = str(tmp_path / "emp")
    main(["employee-export", f"{data_root}/sf0.001", out, """{"dep_list": "'OP','FI'"}"""])
    assert read_export(spark, out).count() > 0
