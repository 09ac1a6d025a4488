import pytest

from tabulark import __main__ as command_line


def test_lists_all_jobs_when_no_job_is_given(capsys):
    command_line.main([])
    listing = capsys.readouterr().out
    assert all(
        f"{name}(" in listing
        for name in ("air.region_scores", "sky.stacking", "stream.air_loads")
    )


def test_parses_typed_arguments_and_saves_job_result(
    spark, tiny_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        [
            "racing.race_form",
            f"data_dir={tiny_data}",
            "n=2",
            "--save",
            str(tmp_path / "form"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "form")).columns[-1]
        == "std_position_last_2_race"
    )


@pytest.mark.parametrize(
    "arguments",
    [["no.such_job"], ["racing.race_form"], ["racing.race_form", "data_dir"]],
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        command_line.main(arguments)
