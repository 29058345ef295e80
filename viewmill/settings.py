"""Settings for the streaming jobs and the publisher, validated before startup."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, fields
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from viewmill.durations import parse_duration, window_seconds
from viewmill.sources.position import StartPosition

# Path of the campaign list, relative to the base directory.
CAMPAIGN_FILE = "input_data/campaigns.csv"


class SettingsError(ValueError):
    """Raised when a setting has an invalid value."""


def parse_flag(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"{text!r} is neither true nor false")
    return text.lower() == "true"


def _validate_not_empty(text: str | None) -> None:
    if not (text or "").strip():
        raise ValueError("must not be empty")


def _validate_time_zone(name: str) -> None:
    try:
        ZoneInfo(name)
    except (ZoneInfoNotFoundError, OSError):
        raise ValueError(
            f"{name!r} is not a time zone such as UTC or Asia/Kolkata"
        ) from None


def _one_of(*choices: str) -> Callable[[str], None]:
    def validate(value: str) -> None:
        if value not in choices:
            raise ValueError(f"{value!r} is not one of {', '.join(choices)}")

    return validate


def _at_least(minimum: int) -> Callable[[int], None]:
    def validate(value: int) -> None:
        if value < minimum:
            raise ValueError(f"must be at least {minimum}")

    return validate


def _setting(
    variable: str, default, validator: Callable | None = None, read: Callable = str
):
    """Define a field parsed from an environment variable by ``read`` and, unless None, checked by ``validator``."""
    return field(
        default=default,
        metadata={"variable": variable, "check": validator, "read": read},
    )


@contextmanager
def _wrap_setting_errors(variable: str) -> Iterator[None]:
    try:
        yield
    except ValueError as exc:
        raise SettingsError(f"{variable}: {exc}") from None


@dataclass(frozen=True)
class Settings:
    """Source, windowing and output configuration for a streaming job.

    The README documents each setting under its environment variable name.
    """

    source: str = _setting("SOURCE", "kafka", _one_of("kafka", "folder", "recording"))
    source_path: str | None = _setting("SOURCE_PATH", None)
    kafka_server: str = _setting("KAFKA_SERVER", "broker:9092", _validate_not_empty)
    topic: str = _setting("TOPIC_NAME", "view_log", _validate_not_empty)
    starting_offsets: str = _setting("STARTING_OFFSETS", "latest")
    fail_on_data_loss: bool = _setting("FAIL_ON_DATA_LOSS", False, read=parse_flag)
    max_offsets_per_trigger: int | None = _setting(
        "MAX_OFFSETS_PER_TRIGGER", None, _at_least(1), int
    )

    window: str = _setting("WINDOW_DURATION", "1 minute", window_seconds)
    watermark_delay: str = _setting("WATERMARK_DELAY", "10 seconds", parse_duration)
    sender_zone: str = _setting("SENDER_TIME_ZONE", "UTC", _validate_time_zone)
    max_clock_lead: str | None = _setting("MAX_CLOCK_LEAD", None, parse_duration)

    trigger_interval: str = _setting("PROCESSING_TIME", "0 seconds", parse_duration)
    run_once: bool = _setting("RUN_ONCE", False, read=parse_flag)
    flush_when_idle: bool = _setting("FLUSH_WHEN_IDLE", False, read=parse_flag)
    state_partitions: int | None = _setting("STATE_PARTITIONS", None, _at_least(1), int)
    count_known_ids: bool = _setting("COUNT_KNOWN_IDS", False, read=parse_flag)

    base_dir: str = _setting(
        "BASE_DATA_LOC_CONTAINER", "/app/data", _validate_not_empty
    )
    output_name: str = _setting("OUTPUT_NAME", "output_data", _validate_not_empty)
    log_level: str = _setting(
        "LOG_LEVEL", "INFO", _one_of("DEBUG", "INFO", "WARN", "ERROR"), str.upper
    )

    send_retries: int = _setting("MAX_RETRIES", 5, _at_least(0), int)
    retry_delay_seconds: int = _setting("RETRY_DELAY", 3, _at_least(0), int)

    def __post_init__(self):
        for setting in fields(self):
            value = getattr(self, setting.name)
            validator = setting.metadata["check"]
            if validator and value is not None:
                with _wrap_setting_errors(setting.metadata["variable"]):
                    validator(value)
        with _wrap_setting_errors("STARTING_OFFSETS"):
            StartPosition.parse(self.starting_offsets, self.topic)
        if self.source != "kafka":
            with _wrap_setting_errors("SOURCE_PATH"):
                _validate_not_empty(self.source_path)

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ, **defaults
    ) -> Settings:
        """Load settings from environment variables, falling back to ``defaults`` and then to the field defaults."""
        values = dict(defaults)
        for setting in fields(cls):
            variable = setting.metadata["variable"]
            if variable in environment:
                with _wrap_setting_errors(variable):
                    values[setting.name] = setting.metadata["read"](
                        environment[variable]
                    )
        return cls(**values)

    @property
    def campaign_file(self) -> str:
        return f"{self.base_dir}/{CAMPAIGN_FILE}"

    @property
    def output_dir(self) -> str:
        return f"{self.base_dir}/{self.output_name}"

    @property
    def checkpoint_dir(self) -> str:
        """Checkpoint path, nested in the output to keep the two together. The underscore hides it from readers."""
        return f"{self.output_dir}/_saveloc"

    @property
    def progress_dir(self) -> str:
        return f"{self.output_dir}/_progress"
