"""Load job definitions from a TOML file. See `examples/jobs.toml` for all settings.

`${NAME}` in a path, URL or connection property expands to that environment variable, which keeps
passwords out of the file.
"""

import os
import re
import tomllib
from collections.abc import Collection, Mapping
from datetime import timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from keelsync.defaults import BATCH_SIZE
from keelsync.jobs.sync import Destination, Source, SyncJob
from keelsync.layout import EVENT_COLUMNS, EVENTS, Layout
from keelsync.sources.catalog import CatalogTable, RepointedTable
from keelsync.sources.folders import Folder
from keelsync.sources.frames import FrameSource
from keelsync.sources.jdbc import Database, DatabaseTable
from keelsync.sources.tables import KeyedTable, SnapshotTable, WatermarkDatedTable

Section = Mapping[str, Any]

_OPTIONAL_JOB_SETTINGS = {
    "columns",
    "optional",
    "key",
    "watermark",
    "batch_size",
    "lookback_hours",
    "quarantine",
}


class ConfigError(ValueError):
    """The job file has missing or invalid settings."""


class JobFile:
    """A parsed job file. A job's databases are resolved lazily, when the job is requested."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        _validate_settings(
            self._settings,
            "the job file",
            required={"state", "jobs"},
            optional={"databases"},
        )
        self.state = self._folder(self._settings["state"])

    @property
    def job_names(self) -> list[str]:
        return list(self._settings["jobs"])

    def job(self, name: str) -> SyncJob:
        settings = self._section("jobs", name)
        _validate_settings(
            settings, f"job {name}", {"source", "destination"}, _OPTIONAL_JOB_SETTINGS
        )
        layout = _parse_layout(settings)
        batch_size = settings.get("batch_size", BATCH_SIZE)
        lookback_hours = settings.get("lookback_hours")
        quarantine_path = settings.get("quarantine")
        return SyncJob(
            name,
            self._source(settings["source"], layout),
            self._destination(settings["destination"], layout),
            self.state,
            layout,
            batch_size=None if batch_size == "all" else batch_size,
            lookback=timedelta(hours=lookback_hours) if lookback_hours else None,
            quarantine=(
                SnapshotTable(self._folder(quarantine_path))
                if quarantine_path
                else None
            ),
        )

    def database(self, name: str) -> Database:
        settings = dict(self._section("databases", name))
        _validate_settings(
            settings, f"database {name}", {"url"}, {"properties", "max_connections"}
        )
        url, properties = settings.pop("url"), settings.pop("properties", {})
        properties = {
            key: _expand_env_vars(str(value)) for key, value in properties.items()
        }
        return Database(self.spark, _expand_env_vars(url), properties, **settings)

    def _source(self, settings: Section, layout: Layout) -> Source:
        if "database" in settings:
            return self._database_table(settings, layout)
        source_type = "table" if "table" in settings else "path"
        _validate_settings(settings, "a source", {source_type}, {"date_column"})
        open_source = (
            FrameSource.catalog if source_type == "table" else FrameSource.parquet
        )
        return open_source(
            self.spark,
            _expand_env_vars(settings[source_type]),
            settings.get("date_column"),
        )

    def _destination(self, settings: Section, layout: Layout) -> Destination:
        if "database" in settings:
            return self._database_table(settings, layout)
        if settings.keys() == {"table", "path"}:
            return RepointedTable(
                self._folder(settings["path"]), settings["table"], layout.key
            )
        if "table" in settings:
            _validate_settings(settings, "a catalog destination", {"table", "format"})
            return CatalogTable(
                self.spark, settings["table"], layout.key, settings["format"]
            )
        _validate_settings(settings, "a destination", {"path"}, {"date_column"})
        folder = self._folder(settings["path"])
        if "date_column" in settings:
            return WatermarkDatedTable(folder, layout, settings["date_column"])
        return KeyedTable(folder, layout.key)

    def _database_table(self, settings: Section, layout: Layout) -> DatabaseTable:
        _validate_settings(settings, "a database table", {"database", "table"})
        return DatabaseTable(
            self.database(settings["database"]), settings["table"], layout
        )

    def _section(self, section_type: str, name: str) -> Section:
        sections = self._settings.get(section_type, {})
        if name not in sections:
            raise ConfigError(
                f"{name!r} is not among the {section_type} {list(sections)}"
            )
        return sections[name]

    def _folder(self, path: str) -> Folder:
        return Folder(self.spark, _expand_env_vars(path))


def _parse_layout(settings: Section) -> Layout:
    key = settings.get("key", EVENTS.key)
    watermark = settings.get("watermark", EVENTS.watermark)
    columns = settings.get("columns", dict(EVENT_COLUMNS))
    return Layout.declare(
        list(columns.items()), key, watermark, settings.get("optional", ())
    )


def _validate_settings(
    settings: Section,
    context: str,
    required: Collection[str],
    optional: Collection[str] = (),
) -> None:
    if unknown := settings.keys() - {*required, *optional}:
        raise ConfigError(f"{context} has unknown settings: {sorted(unknown)}")
    if missing := set(required) - settings.keys():
        raise ConfigError(f"{context} lacks the settings {sorted(missing)}")


def _expand_env_vars(text: str) -> str:
    try:
        return re.sub(r"\$\{(\w+)}", lambda match: os.environ[match[1]], text)
    except KeyError as error:
        raise ConfigError(f"the environment variable {error} is not set") from None
