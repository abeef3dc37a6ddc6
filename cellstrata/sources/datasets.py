"""Schemas of the four source datasets: column names, CSV headers and which columns are numeric."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

INGESTED_AT_COLUMN = "_ingested_at"


@dataclass(frozen=True)
class Dataset:
    """The CSV schema of a source dataset. ``headers`` maps column names, in order, to their CSV headers."""

    name: str
    separator: str
    headers: Mapping[str, str]
    textual: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.headers)

    @property
    def numeric(self) -> list[str]:
        return [column for column in self.headers if column not in self.textual]

    @property
    def required(self) -> list[str]:
        return [column for column in self.headers if column not in self.optional]


NETWORK_LOGS = Dataset(
    name="network_logs",
    separator=";",
    headers={
        "timestamp_log": "Timestamp",
        "deviceid": "DeviceID",
        "devicemake": "DeviceMake",
        "devicemodel": "DeviceModel",
        "network_provider": "Network Provi.",
        "network_type": "NetworkType",
        "rsrp": "RSRP",
        "rsrq": "RSRQ",
        "sinr": "SINR",
        "pci": "PCI",
        "downlink_mbps": "Downlink(Mbps)",
        "uplink_mbps": "Uplink(Mbps)",
        "velocity_kmh": "Velocity(km/h)",
        "latitude": "Latitude",
        "longitude": "Longitude",
        "phone_number": "Phone_Number",
    },
    textual=(
        "timestamp_log",
        "deviceid",
        "devicemake",
        "devicemodel",
        "network_provider",
        "network_type",
        "phone_number",
    ),
    optional=(
        "deviceid",
        "devicemake",
        "devicemodel",
        "network_provider",
        "phone_number",
    ),
)

CDR_CUSTOMERS = Dataset(
    name="cdr_customers",
    separator=";",
    headers={
        "phone_number": "Phone Number",
        "account_length": "Account Length",
        "vmail_message": "VMail Message",
        "day_mins": "Day Mins",
        "day_calls": "Day Calls",
        "day_charge": "Day Charge",
        "eve_mins": "Eve Mins",
        "eve_calls": "Eve Calls",
        "eve_charge": "Eve Charge",
        "night_mins": "Night Mins",
        "night_calls": "Night Calls",
        "night_charge": "Night Charge",
        "intl_mins": "Intl Mins",
        "intl_calls": "Intl Calls",
        "intl_charge": "Intl Charge",
        "custserv_calls": "CustServ Calls",
        "churn": "Churn",
    },
    textual=("phone_number", "churn"),
)

CALL_TESTS = Dataset(
    name="call_tests",
    separator=";",
    headers={
        "date_of_test": "Date Of Test",
        "signal_dbm": "Signal (dBm)",
        "speed_m_s": "Speed (m/s)",
        "distance_from_site_m": "Distance from site (m)",
        "call_test_duration_s": "Call Test Duration (s)",
        "call_test_result": "Call Test Result",
        "call_test_technology": "Call Test Technology",
        "call_test_setup_time_s": "Call Test Setup Time (s)",
        "mos": "MOS",
        "phone_number": "Phone_Number",
    },
    textual=(
        "date_of_test",
        "call_test_result",
        "call_test_technology",
        "phone_number",
    ),
)

TOWERS = Dataset(
    name="towers",
    separator=",",
    headers={
        "radio": "radio",
        "mcc": "mcc",
        "net": "net",
        "area": "area",
        "cell": "cell",
        "unit": "unit",
        "lon": "lon",
        "lat": "lat",
        "range_m": "range",
        "samples": "samples",
        "changeable": "changeable",
        "created": "created",
        "updated": "updated",
        "average_signal": "averageSignal",
        "snapshot_date": "Snapshot_Date",
        "status": "Status",
    },
    textual=("radio", "created", "updated", "snapshot_date", "status"),
    optional=("created", "updated", "status"),
)

DATASETS = (CDR_CUSTOMERS, NETWORK_LOGS, CALL_TESTS, TOWERS)
