"""Classify free-text radio technology labels and one-hot encode the classes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellstrata.functions.text import is_one_of, contains_any

OTHER = "OTHER"


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from one source's labels to canonical technology classes.

    ``synonyms`` lists the classes in order of precedence, each with the aliases matched in addition to
    its own name. Precedence resolves ambiguous labels such as ``5G/LTE`` and differs between sources.
    ``codes`` maps codes to classes; a code must match the whole label.
    """

    synonyms: Mapping[str, tuple[str, ...]]
    flag_prefix: str = ""
    codes: Mapping[str, str] = field(default_factory=dict)

    def classify(self, label: Column | str) -> Column:
        """Return the highest-precedence class that matches the label, or ``OTHER`` if none does."""
        code_matches = [
            F.when(is_one_of(label, [code]), name) for code, name in self.codes.items()
        ]
        synonym_matches = [
            F.when(contains_any(label, [name, *aliases]), name)
            for name, aliases in self.synonyms.items()
        ]
        return F.coalesce(*code_matches, *synonym_matches, F.lit(OTHER))

    @property
    def flags(self) -> dict[str, str]:
        """Mapping from one-hot column name to technology class."""
        return {
            self.flag_prefix + name.lower(): name for name in (*self.synonyms, OTHER)
        }

    def encode(self, technology: Column) -> dict[str, Column]:
        """One-hot encode the technology as one boolean column per class."""
        return {flag: technology == name for flag, name in self.flags.items()}

    def decode(self) -> Column:
        """Return the class whose one-hot column is true."""
        return F.coalesce(
            *(F.when(F.col(flag), name) for flag, name in self.flags.items()),
            F.lit(OTHER),
        )


LOG_TECHNOLOGY = Vocabulary(
    {"NR": ("5G",), "LTE": ("4G",), "UMTS": ("3G",), "GSM": ("2G",), "CDMA": ()},
    flag_prefix="nt_ohe_",
)
TEST_TECHNOLOGY = Vocabulary(
    {
        "VOLTE": ("VOICE LTE",),
        "NR": ("5G",),
        "LTE": ("4G",),
        "UMTS": ("3G", "HSPA"),
        "GSM": ("2G", "EDGE"),
    },
    flag_prefix="tech_ohe_",
)
TOWER_TECHNOLOGY = Vocabulary(
    {"LTE": ("4G",), "NR": ("5G",), "UMTS": ("3G",), "GSM": ("2G",), "CDMA": ()},
    flag_prefix="radio_ohe_",
    codes={"1": "GSM", "2": "CDMA", "3": "UMTS", "4": "LTE", "5": "NR"},
)
EVENT_TECHNOLOGY = Vocabulary(
    {"NR": ("5G",), "LTE": ("4G",), "UMTS": ("3G",), "GSM": ("2G",)}
)
