import pytest

from holdfast.__main__ import main


def test_cli_passes_options_to_job(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "score_scenarios",
            small_dir,
            "--scenarios",
            '{"free": {"monthly_fee": 0}}',
            "--save-to",
            output_path,
        ]
    )
    totals_df = (
        spark.read.parquet(output_path).groupBy("scenario").sum("expected_monthly_loss")
    )
    assert totals_df.collect() == [("free", 0.0)]
