"""Building blocks for expression text."""

from __future__ import annotations

from collections.abc import Iterable


def literal(text: str) -> str:
    """A string constant that stands for exactly ``text``, with no ``${variable}`` filled in."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def sql_literals(texts: Iterable[str]) -> str:
    """String constants separated by commas, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, texts))


def regex_full_match(text: str, pattern: str) -> str:
    """Whether the whole text matches a Java regular expression."""
    anchored = rf"^(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: str, alias: str) -> str:
    """A select item for a costly value.

    Filters are pushed below a plain projection with the expression copied into them, which would
    parse a body once per use. They stay above a generator.
    """
    return f"explode(array({value})) AS {alias}"


def count_true(conditions: Iterable[str]) -> str:
    """How many of the conditions hold; null counts as false."""
    return f"size(filter(array({', '.join(conditions)}), holds -> holds))"


def names_where(conditions: dict[str, str]) -> str:
    """The array of those names whose condition holds, in the given order."""
    named = ", ".join(
        f"IF({test}, {literal(name)}, NULL)" for name, test in conditions.items()
    )
    return f"array_compact(array({named}))"
