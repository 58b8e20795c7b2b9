"""Look up chemical element properties and use them to sort sites into the standard order."""

from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.functions.numbers import EPSILON
from crystal_screen.storage import collect_bounded

# The periodic table has 118 elements. This leaves room for separate isotope and ion entries.
MAX_ELEMENTS = 2000


class Elements:
    """Element lookup table embedded in the query plan as a literal to avoid a join."""

    def __init__(self, element_properties: DataFrame):
        self._rows = collect_bounded(element_properties, MAX_ELEMENTS, "elements")

    def lookup(self, symbol: str, *properties: str) -> str:
        """Return SQL for a struct of an element's properties as doubles; null for an unknown symbol."""
        table = {
            row.element: {name: row[name] for name in properties} for row in self._rows
        }
        fields = ", ".join(f"{name}:double" for name in properties)
        return f"try_element_at({sql.constant(table, f'map<string, struct<{fields}>>')}, {symbol})"


def standard_order(sites: str, elements: Elements) -> str:
    """Return SQL for the indices of ``sites`` sorted by electronegativity, symbol and original index.

    Elements without a known electronegativity sort last.
    """
    electronegativity = (
        f"{elements.lookup('site.element', 'electronegativity')}.electronegativity"
    )
    sort_key = sql.struct(
        electronegativity=f"coalesce({electronegativity}, double('inf'))",
        element="site.element",
        position="position",
    )
    return f"sort_array(transform({sites}, (site, position) -> {sort_key})).position"


def with_ordered_sites(structures: DataFrame, elements: Elements) -> DataFrame:
    """Sort ``sites`` into the standard order and add their original indices as ``old_positions``."""
    with_positions = sql.with_columns_once(
        structures, old_positions=standard_order("sites", elements)
    )
    return sql.add(
        with_positions, sites="transform(old_positions, position -> sites[position])"
    )


def with_property_differences(
    atom_types: DataFrame, elements: Elements, *properties: str
) -> DataFrame:
    """Add ``<property>_gap``: the value a file declares for an ``element`` minus the reference value.

    The difference is null if the element is unknown or either value is null, and 0 if within rounding error.
    """
    enriched = sql.with_columns_once(
        atom_types, _known=elements.lookup("element", *properties)
    )
    diffs = {f"{name}_gap": f"{name} - _known.{name}" for name in properties}
    return sql.add(
        enriched,
        **{
            name: f"if(abs({diff}) < {EPSILON}, 0D, {diff})"
            for name, diff in diffs.items()
        },
    ).drop("_known")
