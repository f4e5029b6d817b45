"""End-to-end CLI tests, from file ingestion to query results."""

import pytest

from girolake.cli import main
from tests.made_up import (
    at,
    csv_header,
    csv_line,
    disbursement,
    payment,
    receipt,
    write_export,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_land_build_and_query(spark, tmp_path, capsys):
    exports, raw, warehouse, output = (
        tmp_path / name for name in ("in", "raw", "built", "saved")
    )
    rows = {
        "payments": payment("p"),
        "receipts": receipt("r", "p"),
        "disbursements": disbursement("d-r"),
    }
    for source_name, row in rows.items():
        write_export(exports, source_name, "export.csv", [csv_line(source_name, row)])

    assert main(["land", str(exports), str(raw), "--strict"]) == 0
    assert (
        main(
            ["build", str(raw), str(warehouse), "--select", "+trf_transfers", "--gated"]
        )
        == 0
    )
    assert "data tests: PASS" in capsys.readouterr().out

    metrics_args = [
        "tpv_usd,take_rate",
        "--group-by",
        "corridor__country_name",
        "--order=-tpv_usd",
    ]
    assert main(["metrics", str(warehouse), *metrics_args]) == 0
    assert "|Mexico                |103.00 |" in capsys.readouterr().out

    star_join = (
        "SELECT subregion FROM fct_transfers JOIN dim_corridor USING (corridor_key)"
    )
    assert main(["sql", str(warehouse), star_join]) == 0
    assert "North America" in capsys.readouterr().out

    assert (
        main(["report", "kpi_top_corridors", str(warehouse), "--save", str(output)])
        == 0
    )
    assert spark.read.parquet(str(output)).first().corridor_name == "MX-MXN"


def test_flat_files_from_another_year_load_into_daily_marts(tmp_path, capsys):
    overrides = {"created_at": at("2027-12-31 23:59:59.999999")}
    rows = {
        "payments": payment("p", **overrides),
        "receipts": receipt("r", "p", **overrides),
        "disbursements": disbursement("d-r", **overrides),
    }
    files = [tmp_path / f"export-{number}.csv" for number in range(3)]
    raw = str(tmp_path / "raw")
    warehouse = str(tmp_path / "built")
    assert main(["land", *map(str, files), raw]) == 2
    assert "export-0.csv does not exist" in capsys.readouterr().err

    for file, (source_name, row) in zip(files, rows.items(), strict=True):
        file.write_text(f"{csv_header(source_name)}\n{csv_line(source_name, row)}\n")
    assert main(["land", *map(str, files), raw, "--strict"]) == 0
    marts = "mart_finance_daily,mart_payout_performance"
    assert (
        main(["build", raw, warehouse, "--select", marts, "--calendar", "observed"])
        == 0
    )

    query = "SELECT date_day FROM mart_finance_daily JOIN mart_payout_performance USING (date_day)"
    assert main(["sql", warehouse, query]) == 0
    assert "2027-12-31" in capsys.readouterr().out


def test_failed_data_tests_return_nonzero_exit_code(hostile, capsys):
    assert main(["test", hostile, "--select", "stg_disbursements"]) == 1
    assert "data tests: ERROR" in capsys.readouterr().out


def test_list_commands_and_unknown_metric_error(capsys):
    assert main(["list-metrics"]) == 0
    assert "take_rate = fee_revenue_usd / tpv_usd" in capsys.readouterr().out
    assert main(["list-dimensions", "success_rate"]) == 0
    assert "corridor" not in capsys.readouterr().out
    assert main(["list-reports"]) == 0
    assert "kpi_churn: When senders" in capsys.readouterr().out
    assert main(["list-dimensions", "profit"]) == 2
    assert "unknown metric profit" in capsys.readouterr().err
