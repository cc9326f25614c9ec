"""Warehouse table registry: column types, required columns, string lengths, keys and load order.

One declared registry drives reading (explicit schemas, so codes such as ``00192`` stay text), conforming
(casts and column order), validation (required columns, lengths, keys, foreign keys) and the full refresh.
Surrogate keys and the foreign keys that point at them are ``bigint`` so they do not overflow at scale.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    max_len: int | None = None


@dataclass(frozen=True)
class Table:
    name: str
    warehouse_name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _s(n: int, required: bool = False) -> tuple:
    return (T.StringType(), required, n)


BIGINT, INT, SMALLINT, TINYINT = T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()
BOOL, DATE, TS = T.BooleanType(), T.DateType(), T.TimestampNTZType()
MONEY12, MONEY10 = T.DecimalType(12, 2), T.DecimalType(10, 2)


def _cols(*specs) -> tuple[Column, ...]:
    out = []
    for spec in specs:
        name, rest = spec[0], spec[1:]
        if isinstance(rest[0], tuple):
            dtype, required, max_len = rest[0]
        else:
            dtype = rest[0]
            required = bool(rest[1]) if len(rest) > 1 else False
            max_len = None
        out.append(Column(name, dtype, required, max_len))
    return tuple(out)


# Columns in declared warehouse order; True marks a required (NOT NULL) column.
PAYERS = Table(
    "payers", "dim.Payer",
    _cols(("PayerKey", BIGINT, True), ("PayerID", _s(20, True)), ("PayerName", _s(200, True)),
          ("PayerType", _s(50, True)), ("PayerCategory", _s(50, True)), ("AvgDaysToPayment", SMALLINT),
          ("DenialRate", T.DecimalType(5, 4))),
    key=("PayerKey",),
)
LOCATIONS = Table(
    "locations", "dim.Location",
    _cols(("LocationKey", BIGINT, True), ("LocationName", _s(100, True)), ("AddressLine1", _s(200)),
          ("City", _s(100)), ("State", _s(2)), ("ZipCode", _s(10)), ("Phone", _s(20)), ("TaxID", _s(20)),
          ("GroupNPI", _s(10))),
    key=("LocationKey",),
)
PROCEDURE_CODES = Table(
    "procedure_codes", "dim.ProcedureCode",
    _cols(("ProcedureCodeKey", BIGINT, True), ("CPTCode", _s(10, True)), ("Description", _s(500, True)),
          ("Category", _s(100, True)), ("BaseCharge", MONEY10), ("RVU", T.DecimalType(8, 3))),
    key=("ProcedureCodeKey",),
)
DIAGNOSIS_CODES = Table(
    "diagnosis_codes", "dim.DiagnosisCode",
    _cols(("DiagnosisCodeKey", BIGINT, True), ("ICD10Code", _s(10, True)), ("Description", _s(500, True)),
          ("Category", _s(100, True))),
    key=("DiagnosisCodeKey",),
)
CALENDAR_DAYS = Table(
    "calendar_days", "dim.Date",
    _cols(("DateKey", INT, True), ("FullDate", DATE, True), ("Year", SMALLINT, True), ("Quarter", TINYINT, True),
          ("Month", TINYINT, True), ("MonthName", _s(20, True)), ("Day", TINYINT, True), ("DayName", _s(20, True)),
          ("WeekOfYear", TINYINT, True), ("IsWeekend", BOOL, True), ("IsHoliday", BOOL, True)),
    key=("DateKey",),
    defaults={"IsWeekend": False, "IsHoliday": False},
)
PROVIDERS = Table(
    "providers", "dim.Provider",
    _cols(("ProviderKey", BIGINT, True), ("ProviderNPI", _s(10, True)), ("FirstName", _s(100, True)),
          ("LastName", _s(100, True)), ("Specialty", _s(100, True)), ("ProviderType", _s(10, True)),
          ("LocationKey", BIGINT, True), ("DEANumber", _s(20)), ("TaxID", _s(20))),
    key=("ProviderKey",),
    unique=("ProviderNPI",),
    foreign_keys=(("LocationKey", "locations", "LocationKey"),),
)
PATIENTS = Table(
    "patients", "dim.Patient",
    _cols(("PatientKey", BIGINT, True), ("PatientID", _s(20, True)), ("FirstName", _s(100, True)),
          ("LastName", _s(100, True)), ("DateOfBirth", DATE, True), ("Gender", _s(1, True)),
          ("AddressLine1", _s(200)), ("City", _s(100)), ("State", _s(2)), ("ZipCode", _s(10)), ("Phone", _s(20)),
          ("InsuranceMemberID", _s(30)), ("PrimaryPayerKey", BIGINT)),
    key=("PatientKey",),
    foreign_keys=(("PrimaryPayerKey", "payers", "PayerKey"),),
)
CLAIMS = Table(
    "claims", "fact.Claims",
    _cols(("ClaimKey", BIGINT, True), ("ClaimID", _s(30, True)), ("PatientKey", BIGINT, True),
          ("ProviderKey", BIGINT, True), ("LocationKey", BIGINT, True), ("PayerKey", BIGINT, True),
          ("ServiceDateKey", INT, True), ("SubmissionDateKey", INT, True), ("TransactionType", _s(10, True)),
          ("ClaimStatus", _s(50, True)), ("EDIInterchangeID", _s(30)), ("FunctionalGroupID", _s(30)),
          ("TotalBilledAmount", MONEY12), ("TotalAllowedAmount", MONEY12), ("TotalPaidAmount", MONEY12),
          ("TotalAdjustmentAmount", MONEY12), ("PatientResponsibility", MONEY12), ("ClaimStatusCode", _s(10)),
          ("PriorAuthNumber", _s(30)), ("ReferralNumber", _s(30)), ("CreatedAt", TS)),
    key=("ClaimKey",),
    unique=("ClaimID",),
    foreign_keys=(("PatientKey", "patients", "PatientKey"), ("ProviderKey", "providers", "ProviderKey"),
                  ("LocationKey", "locations", "LocationKey"), ("PayerKey", "payers", "PayerKey"),
                  ("ServiceDateKey", "calendar_days", "DateKey"),
                  ("SubmissionDateKey", "calendar_days", "DateKey")),
    defaults={"TransactionType": "837P"},
)
CLAIM_LINES = Table(
    "claim_lines", "fact.ClaimLines",
    _cols(("ClaimLineKey", BIGINT, True), ("ClaimKey", BIGINT, True), ("LineNumber", TINYINT, True),
          ("ProcedureCodeKey", BIGINT, True), ("DiagnosisCodeKey", BIGINT, True), ("ServiceDateKey", INT, True),
          ("Units", TINYINT, True), ("ChargeAmount", MONEY10), ("AllowedAmount", MONEY10), ("PaidAmount", MONEY10),
          ("AdjustmentAmount", MONEY10), ("Modifier1", _s(5)), ("Modifier2", _s(5)), ("RevenueCode", _s(10))),
    key=("ClaimLineKey",),
    foreign_keys=(("ClaimKey", "claims", "ClaimKey"), ("ProcedureCodeKey", "procedure_codes", "ProcedureCodeKey"),
                  ("DiagnosisCodeKey", "diagnosis_codes", "DiagnosisCodeKey"),
                  ("ServiceDateKey", "calendar_days", "DateKey")),
    defaults={"Units": 1},
)
ACKNOWLEDGMENTS = Table(
    "acknowledgments", "fact.Acknowledgments",
    _cols(("AcknowledgmentKey", BIGINT, True), ("ClaimKey", BIGINT, True), ("TransactionType", _s(10, True)),
          ("AcknowledgmentDateKey", INT, True), ("AcknowledgmentDate", DATE, True), ("Status", _s(20, True)),
          ("RejectionReasonCode", _s(20)), ("RejectionReasonDescription", _s(500)),
          ("InterchangeControlNumber", _s(20)), ("FunctionalGroupControlNumber", _s(20)),
          ("TransactionSetControlNumber", _s(20)), ("ReceivedAt", TS, True)),
    key=("AcknowledgmentKey",),
    foreign_keys=(("ClaimKey", "claims", "ClaimKey"), ("AcknowledgmentDateKey", "calendar_days", "DateKey")),
)
PAYMENTS = Table(
    "payments", "fact.Payments",
    _cols(("PaymentKey", BIGINT, True), ("ClaimKey", BIGINT, True), ("RemittanceNumber", _s(30, True)),
          ("PaymentDateKey", INT, True), ("PaymentDate", DATE, True), ("BilledAmount", MONEY12),
          ("AllowedAmount", MONEY12), ("PaidAmount", MONEY12), ("AdjustmentAmount", MONEY12),
          ("PatientResponsibility", MONEY12), ("CARC", _s(10)), ("RARC", _s(10)), ("DenialCategory", _s(100)),
          ("DaysToPayment", SMALLINT), ("PaymentMethod", _s(10)), ("CheckEFTNumber", _s(30)),
          ("ReceivedAt", TS, True)),
    key=("PaymentKey",),
    foreign_keys=(("ClaimKey", "claims", "ClaimKey"), ("PaymentDateKey", "calendar_days", "DateKey")),
)

# Parents before children: the order a full refresh replaces tables in.
LOAD_ORDER: tuple[Table, ...] = (
    CALENDAR_DAYS, LOCATIONS, PAYERS, PROVIDERS, PATIENTS, PROCEDURE_CODES, DIAGNOSIS_CODES,
    CLAIMS, CLAIM_LINES, ACKNOWLEDGMENTS, PAYMENTS,
)
TABLES: dict[str, Table] = {t.name: t for t in LOAD_ORDER}
