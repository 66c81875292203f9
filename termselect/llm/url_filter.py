"""URL filtering with wildcard allow and block rules on hosts and paths."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from termselect.llm.kernels.shift_and import ANY_BYTE, ShiftAnd, State
from termselect.llm.rows import with_struct_fields
from termselect.llm.tasks import apply_kernel, record

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# A canonical URL is ".host#path". The leading dot lets one pattern match both a host and its
# subdomains, and the separator cannot occur in either part.
_HOST_PATH_SEPARATOR = "#"
_HOST_BYTES = ANY_BYTE.replace(_HOST_PATH_SEPARATOR.encode(), b"")
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``.

    Within the host or the path, ``*`` matches any sequence of characters and ``?`` exactly one.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path


def _compile_rule(rule: UrlRule) -> list[State]:
    """Compile a rule into automaton states that match canonical URLs."""
    host_glob = f"*.{rule.host}{_HOST_PATH_SEPARATOR}".encode().lower()
    path_glob = f"{rule.path}*".encode()
    states = [State(enters=b"")]
    for glob, alphabet in ((host_glob, _HOST_BYTES), (path_glob, ANY_BYTE)):
        for byte in glob:
            if byte == ord("*"):
                states[-1] = states[-1]._replace(stays=alphabet)
            elif byte == ord("?"):
                leading_bytes = alphabet.translate(None, _UTF8_CONTINUATIONS)
                states.append(State(leading_bytes, stays=_UTF8_CONTINUATIONS))
            else:
                states.append(State(bytes([byte])))
    return states


def judge_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Assign each page the verdict of the longest rule that matches its URL.

    All rules are evaluated by one Shift-And automaton, in a single pass without a shuffle. Its
    tables take 64 bytes per rule character, regardless of the number of pages.

    Args:
        pages: Input pages. Rows are evaluated independently, so duplicates get the same result.
        rules: Rules to match. Ties on length go to block rules, then to the first rule by name.
        default: The verdict when no rule matches.
        url_col: The URL column, with no length limit. The host follows the first ``://`` and ends
            at ``/``, ``?`` or ``#``. The path ends at ``?`` or ``#``. Both are empty if the URL
            is null or has no ``://``.

    Returns:
        ``pages`` with these columns added or replaced: ``host`` (with A-Z lowercased), ``path``,
        ``rule`` (the name of the applied rule, or null), and ``verdict``.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default is {ALLOW!r} or {BLOCK!r}, not {default!r}")
    sorted_rules = sorted(
        set(rules), key=lambda r: (-len(r.name), r.verdict != BLOCK, r.name)
    )
    rule_names = pa.array([*(rule.name for rule in sorted_rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in sorted_rules), default])
    automaton = ShiftAnd([_compile_rule(rule) for rule in sorted_rules])

    def match_rules(canonical_urls: pa.Array) -> pa.StructArray:
        rule_indices = automaton.first_match(canonical_urls) % len(rule_names)
        return record(
            rule=rule_names.take(rule_indices), verdict=verdicts.take(rule_indices)
        )

    url = coalesce(col(url_col).cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})
    canonical = concat(lit("."), "host", lit(_HOST_PATH_SEPARATOR), "path")
    return with_struct_fields(
        parsed, apply_kernel(match_rules, canonical, "rule STRING, verdict STRING")
    )
