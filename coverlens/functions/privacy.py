"""Salted pseudonyms."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from coverlens.functions.text import col_of

def draw_salt() -> str:
    """A fresh random salt of 32 bytes written as 64 hex digits, drawn once per run on the driver."""
    return secrets.token_hex(32)


def _hidden(salt: str) -> Column:
    """The salt as the value of a one-row subquery, so that no plan or event log shows it."""
    return SparkSession.active().createDataFrame([(salt,)], "salt string").select("salt").scalar()


def pseudonym(id_col, salt: str, scope=None) -> Column:
    """First 16 hex digits of SHA-256 over ``salt:id``; a null id hashes as the empty string.

    With ``scope``, a column such as the batch's id, each of its values gets a salt of its own, made from
    ``salt``, so the same id can't be followed from one to another.
    """
    key = _hidden(salt)
    if scope is not None:
        key = F.sha2(F.concat(key, F.lit("/"), col_of(scope).cast("string")), 256)
    text = F.concat(key, F.lit(":"), F.coalesce(col_of(id_col).cast("string"), F.lit("")))
    return F.substring(F.sha2(text, 256), 1, 16)
