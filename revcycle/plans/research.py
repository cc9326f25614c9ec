"""Service lines for research, without protected health information."""

from __future__ import annotations

import secrets
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.functions import key_to_date
from revcycle.plans.common import by_claim, current, dim

#: The greatest age that is told exactly; older people share the next year.
OLDEST = 89


class Pseudonyms:
    """Tokens that stand for keys: an HMAC-SHA-256 of the key under a secret, so they can't be found from the keys without it.

    Only the two padded halves of the secret reach the executors, as a table of one row that queries read through a
    subquery. So neither plans nor event logs hold the secret or anything that gives it away."""

    def __init__(self, df: DataFrame, secret: bytes):
        if not secret:
            raise ValueError("the secret must not be empty")
        block = (secret if len(secret) <= 64 else sha256(secret).digest()).ljust(64, b"\0")
        pads = [bytes(b ^ x for b in block) for x in (0x36, 0x5C)]
        self._pads = df.sparkSession.createDataFrame([tuple(map(bytearray, pads))], "inner_pad binary, outer_pad binary")

    def token(self, kind: str, key: str | Column) -> Column:
        """The token of a key. Keys of different kinds have different tokens even if they are equal."""
        inner, outer = (self._pads.select(c).scalar() for c in ("inner_pad", "outer_pad"))
        name = F.concat(F.lit(f"{kind}:"), F.coalesce(F.col(key).cast("string") if isinstance(key, str) else key.cast("string"), F.lit("")))
        digest = F.unhex(F.sha2(F.concat(inner, name.cast("binary")), 256))
        return F.sha2(F.concat(outer, digest), 256)


def completed_years(born: str | Column, on: str | Column) -> Column:
    """Birthdays passed; one born on 29 February completes a year on 1 March in common years."""
    day = lambda d: F.month(d) * 100 + F.dayofmonth(d)
    return F.year(on) - F.year(born) - (day(on) < day(born)).cast("int")


def deidentified_claims_extract(claim_lines: DataFrame, claims: DataFrame, patients: DataFrame, providers: DataFrame, payers: DataFrame,
                                procedure_codes: DataFrame, diagnosis_codes: DataFrame, secret: bytes | None = None) -> DataFrame:
    """Service lines of current claims with tokens for patient and claim, age in years, year of service and codes.

    Tokens are the same in every run with the same ``secret``. Without one a new secret is drawn and forgotten, so the
    lines of this extract can be linked with each other but not with another extract. What is known of a claim is joined
    before its lines are."""
    names = Pseudonyms(claims, secret if secret is not None else secrets.token_bytes(32))
    about = (current(claims, "PatientKey", "PayerKey", "ProviderKey", "ClaimStatus")
             .join(dim(patients, "PatientKey", "DateOfBirth", "Gender", "State"), "PatientKey", "left")
             .join(dim(payers, "PayerKey", "PayerCategory"), "PayerKey", "left").join(dim(providers, "ProviderKey", "Specialty"), "ProviderKey", "left"))
    lines = by_claim(claim_lines, "ClaimLineKey", "LineNumber", "ProcedureCodeKey", "DiagnosisCodeKey", "ServiceDateKey", "Units", "ChargeAmount")
    rows = (lines.join(about, "ClaimKey").join(dim(procedure_codes, "ProcedureCodeKey", "CPTCode"), "ProcedureCodeKey", "left")
            .join(dim(diagnosis_codes, "DiagnosisCodeKey", "ICD10Code"), "DiagnosisCodeKey", "left"))
    served = key_to_date("ServiceDateKey")
    years = completed_years("DateOfBirth", served)
    age = F.when(years > OLDEST, F.lit(OLDEST + 1)).when(years < 0, F.lit(0)).otherwise(years).cast("int")
    return rows.select(names.token("patient", "PatientKey").alias("PatientToken"), names.token("claim", "ClaimKey").alias("ClaimToken"), "LineNumber", age.alias("AgeYears"),
                       "Gender", "State", F.year(served).alias("ServiceYear"), "PayerCategory", "Specialty", "CPTCode", "ICD10Code", "Units", "ChargeAmount", "ClaimStatus")
