"""Parse and format chemical formulas. A composition is an array of (element, amount) structs sorted by element."""

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import DECIMAL_PATTERN

_TERMS = "array<struct<element:string, amount:double>>"
_STRUCTURAL_TOKEN = r"\(|(?:[A-Z][a-z]?|\))(?:[0-9]+(?:\.[0-9]+)?)?"
_SUM_TERM = rf"\A[A-Za-z]+{DECIMAL_PATTERN}?\z"


def parse_structural_formula(formula: str) -> str:
    """The composition of a formula such as ``Fe2(Co(OH)2)3`` or ``OFe2O``; null if malformed.

    Tokens are read from the right, so a bracket's multiplier is known before its contents. The
    state is the terms so far and a stack of the multipliers in force.
    """
    scale = f"get(state.scales, 0) * {_extract_multiplier('token')}"
    term = sql.struct(element=_extract_symbol("token"), amount=scale)
    pop_scale = (
        "if(size(state.scales) > 1, slice(state.scales, 2, size(state.scales)), NULL)"
    )
    next_state = f"""CASE
        WHEN token = '(' THEN {sql.struct(scales=pop_scale, terms="state.terms")}
        WHEN startswith(token, ')')
            THEN {sql.struct(scales=f"array({scale}) || state.scales", terms="state.terms")}
        ELSE {sql.struct(scales="state.scales", terms=f"array({term}) || state.terms")}
    END"""
    initial_state = sql.struct(scales="array(1D)", terms=f"cast(array() AS {_TERMS})")
    finish = f"if(size(state.scales) = 1, {_sum_by_element('state.terms')}, NULL)"
    composition = f"aggregate(reverse(tokens), {initial_state}, (state, token) -> {next_state}, state -> {finish})"
    is_well_formed = "compact != '' AND array_join(tokens, '') = compact AND NOT contains(compact, '()')"
    tokens = f"regexp_extract_all(compact, {sql.text(_STRUCTURAL_TOKEN)}, 0)"
    parsed = sql.let("tokens", tokens, f"if({is_well_formed}, {composition}, NULL)")
    return sql.let("compact", f"replace({formula}, ' ', '')", parsed)


def parse_sum_formula(formula: str) -> str:
    """Parse a formula such as ``Fe4 O6 Co`` into a composition, or null if any term is malformed."""
    term = sql.struct(
        element=_extract_symbol("word"), amount=_extract_multiplier("word")
    )
    composition = sql.let(
        "terms", f"transform(words, word -> {term})", _sum_by_element("terms")
    )
    return sql.let(
        "words",
        rf"regexp_extract_all({formula}, '\\S+', 0)",
        f"if(forall(words, word -> word RLIKE {sql.text(_SUM_TERM)}), {composition}, NULL)",
    )


def run_length_formula(symbols: str) -> str:
    """Run-length encode the symbols in input order, e.g. ``OFe2O``."""
    run_starts = f"""filter(sequence(0, size({symbols})),
                        i -> get({symbols}, i) IS DISTINCT FROM get({symbols}, i - 1))"""
    run = f"{symbols}[start] || if(starts[k + 1] - start = 1, '', string(starts[k + 1] - start))"
    runs = f"transform(slice(starts, 1, size(starts) - 1), (start, k) -> {run})"
    return sql.let("starts", run_starts, f"array_join({runs}, '')")


def first_appearance_formula(symbols: str) -> str:
    """Format each distinct symbol with its count, in order of first appearance, e.g. ``O2 Fe2``."""
    term = f"symbol || {sql.count_occurrences(symbols, 'symbol')}"
    return f"array_join(transform(array_distinct({symbols}), symbol -> {term}), ' ')"


def numbered_labels(symbols: str) -> str:
    """Suffix each symbol with a per-element sequence number, e.g. ``O1``, ``Fe1``, ``O2``."""
    positions = (
        f"filter(transform({symbols}, (s, i) -> if(s = symbol, i, -1)), i -> i >= 0)"
    )
    labels = f"transform({positions}, (i, k) -> {sql.struct(position='i', label='symbol || (k + 1)')})"
    return f"sort_array(flatten(transform(array_distinct({symbols}), symbol -> {labels}))).label"


def _extract_symbol(token: str) -> str:
    return f"regexp_extract({token}, '[A-Za-z]+', 0)"


def _extract_multiplier(token: str) -> str:
    return f"coalesce(double(regexp_substr({token}, '[0-9.]+')), 1D)"


def _sum_by_element(terms: str) -> str:
    amount = sql.total(terms, "term", "if(term.element = symbol, term.amount, 0D)")
    element_total = sql.struct(element="symbol", amount=amount)
    return f"transform(sort_array(array_distinct({terms}.element)), symbol -> {element_total})"
