"""Warehouse table definitions. The marts keep the Portuguese column names that dashboards use."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.functions.numbers import clip
from cellstrata.functions.times import SECONDS_PER_HOUR, local_day, parse_day, utc_day
from cellstrata.sources import datasets
from cellstrata.sources.datasets import Dataset

# Composite key that identifies a network cell.
TOWER_KEY = ("mcc", "net", "area", "cell", "unit")

# Trace each silver row to its source line so that later deliveries can be merged in.
LINEAGE_COLUMNS = ("line_id", "file_day")


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``key`` is the merge key. If ``by_day_of`` is set, the table is partitioned by that column's date,
    or by its hour if ``hourly`` is set. ``sorted_by_day`` skips rebalancing on write. A rebuild is
    rejected if any ``never_empty`` column is null in every row. ``evolves`` enables schema evolution,
    and ``added`` holds the added columns as (name, type) pairs.
    """

    layer: str
    name: str
    ddl: str
    key: tuple[str, ...] = ()
    by_day_of: str | None = None
    hourly: bool = False
    sorted_by_day: bool = False
    never_empty: tuple[str, ...] = ()
    evolves: bool = False
    added: tuple[tuple[str, str], ...] = ()

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in re.split(r",\s+", self.ddl)) | dict(
            self.added
        )

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def partition(self) -> str | None:
        """The partition column: ``by_day_of`` itself if it is a date, otherwise a derived ``day`` or ``hour``."""
        if self.by_day_of is None:
            return None
        if self.hourly:
            return "hour"
        return self.by_day_of if self.types[self.by_day_of] == "date" else "day"

    @property
    def stored_ddl(self) -> str:
        types = self.types | (
            {self.partition: "bigint" if self.hourly else "date"}
            if self.partition
            else {}
        )
        return ", ".join(f"{backquoted(name)} {dtype}" for name, dtype in types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema. Added columns missing from ``df`` are set to null."""
        missing_columns = {name for name, _ in self.added}.difference(
            df.columns if self.added else ()
        )
        exprs = {
            name: "NULL" if name in missing_columns else backquoted(name)
            for name in self.types
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[n]} AS {dtype}) AS {backquoted(n)}"
                for n, dtype in self.types.items()
            )
        )

    def period(self) -> Column:
        """Return a row's partition value: its :meth:`day`, or hours since the Unix epoch for an hourly table."""
        return (
            F.floor(F.unix_seconds(self.by_day_of) / SECONDS_PER_HOUR)
            if self.hourly
            else self.day()
        )

    def day(self) -> Column:
        """Return a row's partition date. Dates from ``timestamp`` columns are clamped to the years 1 to 9999."""
        dtype = self.types[self.by_day_of]
        if dtype == "timestamp":
            return clip(
                utc_day(self.by_day_of),
                F.expr("DATE '0001-01-01'"),
                F.expr("DATE '9999-12-31'"),
            )
        return {"date": F.col, "timestamp_ntz": local_day, "string": parse_day}[dtype](
            self.by_day_of
        )


def backquoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


class Quarantine(NamedTuple):
    """Tables holding a dataset's raw rejected records and their rejection reasons, linked by ``row_id``."""

    raw: Table
    audit: Table


def _define_quarantine(prefix: str, dataset: Dataset) -> Quarantine:
    raw_ddl = ", ".join(f"{column} string" for column in dataset.columns)
    audit_ddl = "line_number bigint, source_file string, error_description string, loaded_at timestamp_ntz"
    return Quarantine(
        Table(
            "silver",
            f"{prefix}_quarantine_raw",
            f"line_id bigint, row_id string, {raw_ddl}",
            key=("row_id",),
        ),
        Table(
            "silver",
            f"{prefix}_quarantine_audit",
            f"line_id bigint, row_id string, {audit_ddl}",
            key=("row_id",),
        ),
    )


CDR_CUSTOMERS = Table(
    "silver",
    "cdr_customers",
    """silver_row_id bigint, phone_number string, account_length int, vmail_message int,
    day_mins double, day_calls int, day_charge double, eve_mins double, eve_calls int, eve_charge double,
    night_mins double, night_calls int, night_charge double, intl_mins double, intl_calls int, intl_charge double,
    custserv_calls int, churn boolean, line_id bigint, file_day date""",
    key=("phone_number",),
)
NETWORK_LOGS = Table(
    "silver",
    "network_logs",
    """silver_row_id bigint, timestamp_log timestamp_ntz, devicemake string, devicemodel string,
    network_provider string, nt_ohe_lte boolean, nt_ohe_gsm boolean, nt_ohe_umts boolean, nt_ohe_nr boolean,
    nt_ohe_cdma boolean, nt_ohe_other boolean, rsrp double, rsrq double, sinr double, pci double,
    downlink_mbps double, uplink_mbps double, velocity_kmh double, latitude double, longitude double,
    phone_number string, line_id bigint, file_day date""",
    key=("line_id",),
    by_day_of="timestamp_log",
    sorted_by_day=True,
)
CALL_TESTS = Table(
    "silver",
    "call_tests",
    """silver_row_id bigint, date_of_test timestamp_ntz, signal_dbm double, speed_m_s double,
    distance_from_site_m double, duration_s double, setup_time_s double, result boolean, mos double,
    phone_number string, tech_ohe_gsm boolean, tech_ohe_umts boolean, tech_ohe_lte boolean,
    tech_ohe_volte boolean, tech_ohe_nr boolean, tech_ohe_other boolean, line_id bigint, file_day date""",
    key=("date_of_test", "phone_number"),
    by_day_of="date_of_test",
    sorted_by_day=True,
)
TOWERS = Table(
    "silver",
    "towers",
    """silver_row_id bigint, mcc int, net int, area int, cell int, unit bigint, lon double, lat double,
    range_m int, samples int, changeable int, created string, updated string, average_signal double,
    snapshot_date string, status boolean, radio_ohe_gsm boolean, radio_ohe_umts boolean, radio_ohe_lte boolean,
    radio_ohe_nr boolean, radio_ohe_cdma boolean, radio_ohe_other boolean, line_id bigint, file_day date""",
    key=(*TOWER_KEY, "snapshot_date"),
    by_day_of="snapshot_date",
)

CDR_QUARANTINE = _define_quarantine("cdr", datasets.CDR_CUSTOMERS)
LOG_QUARANTINE = _define_quarantine("network_logs", datasets.NETWORK_LOGS)
TEST_QUARANTINE = _define_quarantine("call_tests", datasets.CALL_TESTS)
TOWER_QUARANTINE = _define_quarantine("towers", datasets.TOWERS)

# The full tower key is stored after the published columns because cell IDs are not unique across areas.
NETWORK_QUALITY = Table(
    "gold",
    "network_quality_daily",
    """gold_row_id bigint, data_hora timestamp_ntz, zona string, latitude_ocorrencia double,
    longitude_ocorrencia double, torre_latitude double, torre_longitude double, id_antena_conectada bigint,
    estado_antena boolean, distancia_antena_m double, tecnologia_rede string, potencia_rsrp double,
    qualidade_rsrq double, ruido_sinr double, velocidade_downlink double, telefones_sucesso bigint,
    telefones_falha bigint, telefones_sem_teste bigint, mcc int, net int, area int, cell int, unit bigint""",
    key=("data_hora", *TOWER_KEY),
    by_day_of="data_hora",
    never_empty=("id_antena_conectada", "estado_antena", "distancia_antena_m"),
    evolves=True,
)
CHURN_RISK = Table(
    "gold",
    "churn_risk_daily",
    """gold_row_id bigint, data_referencia date, telefone string, afetado_tempestade boolean,
    receita_em_risco double, tempo_subscrito int, total_chamadas_suporte int, total_drops bigint,
    qualidade_audio_mos double, desistencia boolean""",
    key=("data_referencia", "telefone"),
    by_day_of="data_referencia",
    never_empty=("telefone", "data_referencia", "desistencia"),
    evolves=True,
)

EVENT_FIELDS = """event_id string, phone_number string, device_id string, network_type string,
    rsrp double, sinr double, latitude double, longitude double"""

EVENTS_RAW = Table(
    "bronze",
    "network_events_raw",
    f"{EVENT_FIELDS}, event_time_raw string, ingestion_timestamp timestamp, ingest_batch_id string",
    key=("event_id",),
    by_day_of="ingestion_timestamp",
)
CHECKPOINTS = Table(
    "bronze",
    "streaming_checkpoints",
    "job_name string, last_silver_watermark timestamp, updated_at timestamp",
    key=("job_name",),
)
EVENTS_CLEAN = Table(
    "silver",
    "network_events_clean",
    f"{EVENT_FIELDS}, event_time timestamp, ingested_at timestamp",
    key=("event_id",),
    by_day_of="event_time",
)
EVENTS_HOURLY = Table(
    "gold",
    "network_events_hourly",
    """bucket_hour timestamp, network_type string, event_count bigint, avg_rsrp double, avg_sinr double,
    poor_signal_count bigint, updated_at timestamp""",
    by_day_of="bucket_hour",
)

SILVER_TABLES = (CDR_CUSTOMERS, NETWORK_LOGS, CALL_TESTS, TOWERS)
SILVER_LAYER = (
    *SILVER_TABLES,
    *CDR_QUARANTINE,
    *LOG_QUARANTINE,
    *TEST_QUARANTINE,
    *TOWER_QUARANTINE,
)
GOLD_LAYER = (NETWORK_QUALITY, CHURN_RISK)
BATCH_TABLES = (*SILVER_LAYER, *GOLD_LAYER)
EVENT_TABLES = (EVENTS_RAW, CHECKPOINTS, EVENTS_CLEAN, EVENTS_HOURLY)
