"""Expressions that extract authors, history dates, links and identifiers from a record's arrays."""

from __future__ import annotations

from citelake.functions.dates import parse_day
from citelake.functions.sql import literal, regex_full_match
from citelake.functions.text import NUMBER_PATTERN
from citelake.schema import LIST_TYPES, RECORD_FIELDS, REQUIRED_DATES

# True for a cleaned record that has all the dates required by the store.
IS_DATED = "(" + " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_DATES) + ")"

# Supported link types between records.
RELATIONS = ("cites", "updates", "corrects", "retracts")

_PERSON_NAME_EXPR = "IF(author.authtype = 'Person', trim(author.name), NULL)"


def person_names(authors: str = "authors") -> str:
    """Return the trimmed names of ``Person`` authors in byline order, including duplicates."""
    return f"filter(transform({authors}, author -> {_PERSON_NAME_EXPR}), person -> person <> '')"


def distinct_person_names(authors: str = "authors") -> str:
    """Return the distinct names of a record's ``Person`` authors."""
    return f"array_distinct({person_names(authors)})"


def person_authors(authors: str = "authors") -> str:
    """Return each person's index in the full author list, name and cluster id (null if empty)."""
    person_struct = f"""named_struct('author_no', place, 'name', {_PERSON_NAME_EXPR},
        'clusterid', IF(author.clusterid = '', NULL, author.clusterid))"""
    return f"filter(transform({authors}, (author, place) -> {person_struct}), person -> person.name <> '')"


def earliest_status_date(status: str, history: str = "history") -> str:
    """Return the earliest parseable date among the history events with the given status."""
    events = f"filter({history}, event -> event.pubstatus = {literal(status)})"
    return f"array_min(transform({events}, event -> {parse_day('event.date')}))"


def modification_day(history: str = "history") -> str:
    """Return the latest parseable date in the history, regardless of status."""
    return f"array_max(transform({history}, event -> {parse_day('event.date')}))"


def link_targets(relation: str, refs: str = "refs", uid: str = "uid") -> str:
    """Return a record's distinct target uids for one of the ``RELATIONS``, excluding self-links."""
    links = f"filter({refs}, link -> {regex_full_match('link', f'{relation} {NUMBER_PATTERN}')})"
    targets = f"transform({links}, link -> bigint(substr(link, {len(relation) + 2})))"
    return f"array_remove(array_distinct({targets}), {uid})"


# A record's distinct target uids across all link types, excluding self-links.
ALL_LINK_TARGETS = f"array_distinct(concat({', '.join(map(link_targets, RELATIONS))}))"


def identifiers(idtype: str, articleids: str = "articleids") -> str:
    """Return the trimmed, non-empty identifiers of one type, in list order."""
    value = f"IF(item.idtype = {literal(idtype)}, trim(item.value), NULL)"
    return f"filter(transform({articleids}, item -> {value}), value -> value <> '')"


def has_pubtype(type_name: str, pubtype: str = "pubtype") -> str:
    """Check whether the publication types contain an exact match for ``type_name``; never null."""
    return f"coalesce(array_contains({pubtype}, {literal(type_name)}), false)"


def content_digest() -> str:
    """Hash all 43 cleaned fields with SHA-256, to compare records without shuffling full rows.

    The fields are hashed as JSON, which distinguishes null from empty and keeps field boundaries.
    """
    scalars = ", ".join(
        f"string({name})" for name in RECORD_FIELDS if name not in LIST_TYPES
    )
    return (
        f"unhex(sha2(to_json(struct(array({scalars}), {', '.join(LIST_TYPES)})), 256))"
    )
