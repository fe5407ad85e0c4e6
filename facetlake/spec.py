"""Declarative description of a catalogue and of a dashboard filter state.

The jobs never hard-code column names: a ``CatalogSpec`` names the item key, the single-valued
attributes, the measures and the multi-valued facets (each a JSON list column plus the path to
the value name inside one element).  ``CATALOG`` describes the game catalogue handled here.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FacetSpec:
    """A multi-valued attribute stored as a JSON list of objects."""

    name: str  # facet label used in table names: genre, platform, store
    source_column: str  # bronze column holding the JSON list
    path: tuple[str, ...]  # path from a list element to the value name
    aliases: tuple[tuple[str, str], ...] = ()  # exact value renames applied after parsing

    @property
    def value_column(self) -> str:
        return f"{self.name}_name"

    @property
    def key_column(self) -> str:
        return f"{self.name}_id"

    @property
    def names_column(self) -> str:
        return f"{self.name}_names"


@dataclass(frozen=True)
class CatalogSpec:
    """Columns of the bronze record table and how the cleaning treats them."""

    key: str = "id"
    item_key: str = "item_id"
    attributes: tuple[str, ...] = ("slug", "name", "released", "tba")
    measures: tuple[str, ...] = (
        "rating",
        "ratings_count",
        "reviews_text_count",
        "added",
        "playtime",
        "reviews_count",
    )
    facets: tuple[FacetSpec, ...] = field(default_factory=tuple)
    maturity_source: str = "esrb_rating"
    maturity_path: tuple[str, ...] = ("name",)
    maturity_default: str = "Everyone"
    maturity_sentinels: tuple[str, ...] = ("Not Rated",)
    freshness: str = "updated"  # source update time; the newest copy of an item survives
    # Bronze columns that no job reads; they are dropped before cleaning.
    unused_columns: tuple[str, ...] = ()

    def facet(self, name: str) -> FacetSpec:
        for f in self.facets:
            if f.name == name:
                return f
        raise KeyError(f"unknown facet {name!r}; known: {[f.name for f in self.facets]}")


CATALOG = CatalogSpec(
    facets=(
        FacetSpec("genre", "genres", ("name",)),
        # The platform alias PC is folded into Windows.
        FacetSpec("platform", "platforms", ("platform", "name"), aliases=(("PC", "Windows"),)),
        FacetSpec("store", "stores", ("store", "name")),
    ),
    # The fourteen bronze columns the jobs never read.
    unused_columns=(
        "user_game",
        "clip",
        "saturated_color",
        "dominant_color",
        "short_screenshots",
        "metacritic",
        "suggestions_count",
        "updated",
        "rating_top",
        "background_image",
        "parent_platforms",
        "added_by_status",
        "ratings",
        "tags",
    ),
)

ALL = "%"


@dataclass(frozen=True)
class FilterState:
    """The four dashboard picks.  Each is a LIKE pattern; ``%`` selects everything.

    ``%`` and ``_`` are wildcards, every other character (backslash included) stands for
    itself, matching is case-sensitive without trimming, and a ``None`` pick matches nothing.
    """

    year: str | None = ALL
    genre: str | None = ALL
    platform: str | None = ALL
    maturity: str | None = ALL

    def pick(self, name: str) -> str | None:
        return getattr(self, name)


FILTERS = ("year", "genre", "platform", "maturity")
