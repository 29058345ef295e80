from datetime import timedelta

import pytest

from viewmill.durations import parse_duration, to_spark_interval
from viewmill.settings import Settings, SettingsError
from viewmill.sources.position import EARLIEST, LATEST, StartPosition


def test_defaults_use_kafka_source_and_one_minute_window():
    settings = Settings.from_environment({})
    assert (settings.source, settings.kafka_server, settings.topic) == (
        "kafka",
        "broker:9092",
        "view_log",
    )
    assert (settings.window, settings.watermark_delay) == ("1 minute", "10 seconds")
    assert (settings.trigger_interval, settings.flush_when_idle) == ("0 seconds", False)
    assert (settings.starting_offsets, settings.fail_on_data_loss) == ("latest", False)


def test_paths_are_derived_from_base_directory():
    settings = Settings.from_environment({"BASE_DATA_LOC_CONTAINER": "hdfs:///views"})
    assert settings.campaign_file == "hdfs:///views/input_data/campaigns.csv"
    assert settings.output_dir == "hdfs:///views/output_data"
    assert settings.checkpoint_dir == "hdfs:///views/output_data/_saveloc"


def test_env_vars_are_parsed_and_override_defaults():
    environment = {
        "FAIL_ON_DATA_LOSS": "TRUE",
        "LOG_LEVEL": "warn",
        "STATE_PARTITIONS": "30",
        "OUTPUT_NAME": "mine",
    }
    settings = Settings.from_environment(
        environment, output_name="other", window="7 minutes"
    )
    assert (
        settings.fail_on_data_loss,
        settings.log_level,
        settings.state_partitions,
    ) == (True, "WARN", 30)
    assert (settings.output_name, settings.window) == ("mine", "7 minutes")


@pytest.mark.parametrize(
    "variable, value",
    [
        ("WINDOW_DURATION", "minute"),
        ("WINDOW_DURATION", "0 seconds"),
        ("WINDOW_DURATION", "1.5 seconds"),
        ("WINDOW_DURATION", "1 month"),
        ("WINDOW_DURATION", "99999999999999 weeks"),
        ("WATERMARK_DELAY", "-10 seconds"),
        ("PROCESSING_TIME", ""),
        ("MAX_CLOCK_LEAD", "soon"),
        ("BASE_DATA_LOC_CONTAINER", " "),
        ("KAFKA_SERVER", ""),
        ("TOPIC_NAME", ""),
        ("LOG_LEVEL", "LOUD"),
        ("SOURCE", "socket"),
        ("SENDER_TIME_ZONE", "Asia"),
        ("SENDER_TIME_ZONE", "Moon/Base"),
        ("FAIL_ON_DATA_LOSS", "maybe"),
        ("STATE_PARTITIONS", "0"),
        ("MAX_RETRIES", "-1"),
        ("MAX_RETRIES", "many"),
        ("STARTING_OFFSETS", "newest"),
        ("STARTING_OFFSETS", "[0]"),
        ("STARTING_OFFSETS", '{"view_log": {"0": 5}'),
        ("STARTING_OFFSETS", '{"other": {"0": 5}}'),
        ("STARTING_OFFSETS", '{"view_log": {"first": 5}}'),
        ("STARTING_OFFSETS", '{"view_log": {"0": "5"}}'),
        ("STARTING_OFFSETS", '{"view_log": {"0": -3}}'),
    ],
)
def test_invalid_value_raises_error_naming_env_var(variable, value):
    with pytest.raises(SettingsError, match=f"^{variable}: "):
        Settings.from_environment({variable: value})


def test_folder_source_requires_path():
    with pytest.raises(SettingsError, match="SOURCE_PATH"):
        Settings(source="folder")


@pytest.mark.parametrize(
    "text, seconds",
    [
        ("0 seconds", 0),
        ("1 second", 1),
        (" 7 MINUTES ", 420),
        ("interval 1 hour 30 minutes", 5_400),
    ],
)
def test_parses_and_formats_durations(text, seconds):
    assert parse_duration(text) == timedelta(seconds=seconds)
    assert to_spark_interval(text) == f"{seconds * 1_000} milliseconds"


def test_parses_start_positions():
    assert StartPosition.parse("Latest", "views") == StartPosition(LATEST)
    assert StartPosition.parse("earliest", "views") == StartPosition(EARLIEST)
    offsets = '{"views": {"0": 5000000000, "-3": -1}}'
    assert StartPosition.parse(offsets, "views") == StartPosition(
        EARLIEST, {0: 5_000_000_000, -3: LATEST}
    )
