"""Schemas for the 43-field citation record and the pipeline's tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE, MOMENT = DateType(), TimestampNTZType()


def struct_of(**field_types: DataType) -> StructType:
    """Build a struct of nullable fields in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Record fields, in the order used by the service, the CSV files and the store.
RECORD_FIELDS = tuple("""
    uid pubdate epubdate source authors lastauthor title sorttitle volume issue pages lang
    nlmuniqueid issn essn pubtype recordstatus pubstatus articleids history refs attributes
    pmcrefcount fulljournalname elocationid doctype srccontriblist booktitle medium edition
    publisherlocation publishername srcdate reportnumber availablefromurl locationlabel
    doccontriblist docdate bookname chapter sortpubdate sortfirstauthor vernaculartitle
    """.split())

REQUIRED_DATES = ("pubdate", "epubdate", "sortpubdate")
OPTIONAL_DATES = ("srcdate", "docdate")
DATE_FIELDS = REQUIRED_DATES + OPTIONAL_DATES

LIST_TYPES = {
    "authors": ArrayType(struct_of(name=TEXT, authtype=TEXT, clusterid=TEXT)),
    "lang": ArrayType(TEXT),
    "pubtype": ArrayType(TEXT),
    "articleids": ArrayType(struct_of(idtype=TEXT, idtypen=INT, value=TEXT)),
    "history": ArrayType(struct_of(pubstatus=TEXT, date=TEXT)),
    "refs": ArrayType(TEXT),
    "attributes": ArrayType(TEXT),
    "srccontriblist": ArrayType(TEXT),
    "doccontriblist": ArrayType(TEXT),
}

TEXT_FIELDS = tuple(
    name for name in RECORD_FIELDS if name not in ("uid", *DATE_FIELDS, *LIST_TYPES)
)

_ALL_TEXT = dict.fromkeys(RECORD_FIELDS, TEXT)
_TYPED_SCALARS = {"uid": BIGINT, **dict.fromkeys(DATE_FIELDS, MOMENT)}

# Field types for raw records, cleaned records as stored, and flat records (lists as strings).
RAW_TYPES = {**_ALL_TEXT, **LIST_TYPES}
RECORD_TYPES = {**RAW_TYPES, **_TYPED_SCALARS}
FLAT_TYPES = {**_ALL_TEXT, **_TYPED_SCALARS}

TABLE_SCHEMAS = {
    "feeds": struct_of(
        feed_id=BIGINT,
        db=TEXT,
        term=TEXT,
        datetype=TEXT,
        start_date=DATE,
        end_date=DATE,
    ),
    "search_responses": struct_of(
        search_id=BIGINT,
        feed_id=BIGINT,
        ds=DATE,
        fetched_at=MOMENT,
        http_status=INT,
        body=TEXT,
    ),
    "summary_responses": struct_of(
        response_id=BIGINT,
        search_id=BIGINT,
        ds=DATE,
        chunk_no=INT,
        fetched_at=MOMENT,
        body=TEXT,
    ),
    "raw_records": struct_of(copy_id=BIGINT, ds=DATE, fetched_at=MOMENT, **RAW_TYPES),
    "csv_lines": struct_of(line_id=BIGINT, ds=DATE, line=TEXT),
    "staged_citations": struct_of(**RECORD_TYPES, ds=DATE),
    "citations": struct_of(**RECORD_TYPES),
}


def wire_name(field: str) -> str:
    """Return a field's name in JSON bodies and CSV headers.

    Tables use ``refs`` because ``references`` is a SQL keyword.
    """
    return "references" if field == "refs" else field
