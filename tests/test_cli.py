import pytest

from gridcarbon import cli
from gridcarbon.plans.warehouse import Warehouse
from gridcarbon.sources.database import URL_SETTING, get_database
from tests.support import (
    create_feed_df,
    make_reading,
    create_readings_df,
    record,
    rows_of,
)


@pytest.fixture
def session(spark, monkeypatch):
    isolated_session = spark.newSession()
    monkeypatch.setattr(cli, "build_session", lambda *_: isolated_session)
    return isolated_session


@pytest.fixture
def feed_path(session, tmp_path):
    create_feed_df(session, [record(0, "10")]).write.parquet(str(tmp_path / "feed"))
    return tmp_path / "feed"


def run(*args):
    return cli.main([str(arg) for arg in args])


@pytest.mark.usefixtures("session")
def test_default_query_is_hourly_intensity(small_data, capsys):
    assert run("query", "--data", small_data) == 0
    assert "carbon_intensity_g_per_kwh" in capsys.readouterr().out


def test_refresh_deliver_and_replay(session, feed_path, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    database = get_database(session)
    session.conf.set(URL_SETTING, database.url)
    assert (
        run(
            "refresh",
            "--warehouse",
            warehouse_dir,
            "--feed",
            feed_path,
            "--schema-prefix",
            "cli_",
        )
        == 0
    )
    assert (
        session.table("cli_marts.hourly_intensity").first().carbon_intensity_g_per_kwh
        == 0.49
    )

    assert run("deliver", "--warehouse", warehouse_dir) == 0
    assert (
        database.read_table("marts.fuel_mix", "period_utc").first().generation_share
        == 1
    )
    assert session.read.jdbc(database.url, "marts.daily_intensity").first().hours == 1

    assert (
        run(
            "replay",
            "--warehouse",
            tmp_path / "new",
            "--archive",
            warehouse_dir / "archive/pulls",
        )
        == 0
    )
    assert list(
        rows_of(Warehouse(session, tmp_path / "new").readings.read(), "value")
    ) == [(10,)]


def test_restore_and_stream(session, feed_path, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    export_dir = tmp_path / "export"
    create_readings_df(session, [make_reading(0, 1), make_reading(1, 2)]).write.parquet(
        str(export_dir)
    )
    assert run("restore", "--warehouse", warehouse_dir, "--export", export_dir) == 0
    assert run("stream", "--warehouse", warehouse_dir, "--inbox", feed_path) == 0
    assert set(rows_of(session.table("marts.fuel_mix"), "generation_mw")) == {
        (10,),
        (2,),
    }


def test_gate_release_and_repair(session, feed_path, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    factors_path = tmp_path / "edition.csv"
    assert run("refresh", *warehouse_args, "--feed", feed_path, "--gate") == 1
    assert (
        run(
            "build",
            *warehouse_args,
            "--gate",
            "--run-at",
            "2024-01-11",
            "--respondents",
            "ISNE",
        )
        == 0
    )

    for csv_text, exit_code in (
        ("name,factor\nCoal,2", 1),
        ("name,factor\nOther,2", 0),
    ):
        factors_path.write_text(csv_text)
        assert run("release", *warehouse_args, "--factors", factors_path) == exit_code
    assert run("build", *warehouse_args) == run("repair", *warehouse_args) == 0
    for mart in ("hourly_intensity", "hourly_intensity_cleaned"):
        assert session.table(f"marts.{mart}").first().carbon_intensity_g_per_kwh == 2


def test_failed_check_returns_nonzero_exit_code(session, tmp_path):
    create_readings_df(session, [make_reading(0, 1), make_reading(0, 2)]).write.parquet(
        str(tmp_path / "twice")
    )
    assert (
        run(
            "build",
            "--warehouse",
            tmp_path / "warehouse",
            "--source",
            tmp_path / "twice",
        )
        == 1
    )


@pytest.mark.usefixtures("session")
def test_download_requires_api_key(monkeypatch, tmp_path):
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.API_KEY_VARIABLE):
        run("ingest", "--warehouse", tmp_path)
