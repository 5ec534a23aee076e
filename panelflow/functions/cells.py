"""Parse published cells: a number or ``:`` (missing), followed by an optional quality flag.

These functions take and return SQL strings so that they can be used inside SQL lambdas.
"""

TAB = "'\t'"

# (?U) makes \s match all Unicode whitespace. Possessive quantifiers keep matching linear-time on
# long notes.
_NUMBER = r"[+-]?+(?>[0-9]+\.?[0-9]*|\.[0-9]+)(?>[eE][+-]?[0-9]+)?+"
_SPACES = r"[^\S\t]*+"
# Matches a cell that is not a plain number, capturing its leading number if present.
_CELL_TO_CLEAN = (
    rf"(?U)\t(?![0-9]++\.?+[0-9]*+ ?+(?![^\t])){_SPACES}({_NUMBER}(?!\S))?+[^\t]*+"
)
# The start of a cell whose first token is neither the missing marker nor a short plain number.
_NONSTANDARD_CELL = rf"(?U)\t{_SPACES}(?!(?>:|[0-9]{{1,18}}(?:\.[0-9]*)?)?+(?!\S))"
_NON_MISSING_CELL = r"(?U)^\s*+(?!:(?!\S))\S"
_FLAG = r"(?U)^\s*+\S++\s++(?!:(?!\S))(\S+)"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or whitespace-only."""
    return rf"({text} IS NULL OR {text} NOT RLIKE r'(?U)\S')"


def strip(text: str) -> str:
    """Trim Unicode whitespace. The built-in ``trim`` leaves tabs and non-breaking spaces."""
    return rf"regexp_replace({text}, r'(?U)^\s++|\s++\z', '')"


def extract_numeric_strings(line: str) -> str:
    """Split a line into fields, reducing each cell to its leading number or an empty string.

    A plain cast would also parse ``12d``, ``12f`` and ``nan`` as numbers. A single regex pass that
    skips plain numeric cells is several times faster than matching each cell separately.
    """
    return f"split(regexp_replace({line}, r'{_CELL_TO_CLEAN}', '\t$1'), {TAB})"


def value(numeric_string: str) -> str:
    """Cast an element of `extract_numeric_strings` to double; null if it is empty or overflows.

    Modulo infinity preserves finite values and turns infinite ones into NaN, which avoids parsing
    the string a second time for the overflow check.
    """
    finite_value = (
        f"nanvl(try_cast({numeric_string} AS double) % double('Infinity'), NULL)"
    )
    return f"CASE WHEN {numeric_string} <> '' THEN {finite_value} END"


def extract_flag(cell: str, numeric_string: str) -> str:
    """Return the cell's second token, or null if it is absent or is the missing marker."""
    return f"""CASE WHEN {cell} <> {numeric_string} AND {cell} RLIKE r'{_FLAG}'
        THEN regexp_extract({cell}, r'{_FLAG}', 1) END"""


def has_nonstandard_cell(line: str) -> str:
    """Cheap pre-filter for `has_unparseable_cell`: false for most lines, no false negatives."""
    return f"{line} RLIKE r'{_NONSTANDARD_CELL}'"


def has_unparseable_cell(line: str) -> str:
    """Check whether any cell's first token is neither a number nor the missing marker."""
    pairs = f"zip_with(split({line}, {TAB}), {extract_numeric_strings(line)}, (raw, cut) -> struct(raw, cut))"
    is_unparseable = (
        f"{value('cell.cut')} IS NULL AND cell.raw RLIKE r'{_NON_MISSING_CELL}'"
    )
    return f"exists(slice({pairs}, 2, octet_length({line})), cell -> {is_unparseable})"
