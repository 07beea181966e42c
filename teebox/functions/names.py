"""Player-name normalisation.

Slate files spell names freely: stray and repeated spaces, case, Unicode
composition.  Matching keys are built by Arrow-batched pandas UDFs, because
Spark has no Unicode case folding (``str.casefold``); everything else is
built-in.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# Ship this module's code with the UDFs so that workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Characters that str.split treats as white space.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _squash(s: str) -> str:
    return " ".join(s.split())


@F.pandas_udf(StringType())
def _match_key(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else _squash(s).casefold())


@F.pandas_udf(StringType())
def _match_key_nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", _squash(s)).casefold())


@F.pandas_udf(StringType())
def _trimmed_key(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else s.strip().casefold())


def match_key(name: Column, nfc: bool = False) -> Column:
    """Trimmed, inner white space collapsed, case-folded; NFC-composed first if asked."""
    return (_match_key_nfc if nfc else _match_key)(name)


def trimmed_key(name: Column) -> Column:
    """Trimmed and case-folded; inner white space stays as written."""
    return _trimmed_key(name)


def strip(text: Column) -> Column:
    """``text`` without leading and trailing white space: tabs, line breaks and Unicode spaces too."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_name(name: Column) -> Column:
    """Outer white space removed and inner runs made one space."""
    return F.trim(F.regexp_replace(name, f"[{WHITE_SPACE}]+", " "))


def first_last(name: Column) -> Column:
    """'Last, First' to 'First Last' by swapping the trimmed parts around the first comma."""
    before = strip(F.substring_index(name, ",", 1))
    after = strip(F.regexp_extract(name, r"^[^,]*,(.*)$", 1))
    swapped = strip(F.concat_ws(" ", after, before))
    return F.when(F.instr(name, ",") > 0, swapped).otherwise(name)
