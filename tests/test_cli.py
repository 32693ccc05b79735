"""Tests that CLI commands run their jobs and report the outcome."""

from pathlib import Path

import pytest

from latemile.cli import main
from latemile.model.dataset import split_orders
from tests.support import export_csv

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("command", "output"),
    [
        (["mart", "--table", "my_mart"], "my_mart"),
        (["dashboard"], "delivery_kpis"),
        (["merge", "orders"], "shop_orders"),
        (["stream", "zips"], "live_zip_centroids"),
        (["stream", "kpis"], "live_delivery_kpis"),
    ],
)
def test_job_writes_output_table(odd_data, target, command, output):
    assert main([*command, odd_data, target.folder]) == 0
    assert not target.read(output).isEmpty()


def test_trains_model_and_scores_orders(odd_data, target, capsys):
    paths = [odd_data, target.folder, target.path("model")]
    assert main(["train", *paths, "--trees", "2"]) == main(["score", *paths]) == 0
    assert "macro_avg" in capsys.readouterr().out
    assert target.read("unshipped_order_risk").first()["order_id"] == "od"


def test_query_results_are_printed_or_written_to_target(odd_data, target, capsys):
    main(["query", "score_by_lateness", odd_data])
    main(["sql", odd_data, "SELECT max(seller_city) FROM {sellers}"])
    stdout = capsys.readouterr().out
    assert "On Time" in stdout and "south" in stdout
    main(["query", "zip_centroids", odd_data, "--target", target.folder])
    assert target.read("zip_centroids").count() == 5


def test_blocked_load_returns_nonzero_exit_code(empty_data, tmp_path):
    csv_dir = export_csv(empty_data, tmp_path / "csv")
    Path(csv_dir, "sellers.csv").write_text("header\na seller with too few fields\n")
    assert main(["load", csv_dir, str(tmp_path / "tables")]) == 1
