"""Study configuration: the year range, source datasets and filters that select their totals."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

IMMIGRATION = "immigration"
EMIGRATION = "emigration"
POPULATION = "population"
GDP = "gdp"
UNEMPLOYMENT = "unemployment"

FLOWS = (IMMIGRATION, EMIGRATION)
INDICATORS = (POPULATION, GDP, UNEMPLOYMENT)
COVARIATES = (GDP, UNEMPLOYMENT)

ARIMA = "arima"
HOLT = "holt"
RANDOM_FOREST = "random_forest"


@dataclass(frozen=True)
class Source:
    """A measure's source dataset and the dimension filters that its lines must all match."""

    source_id: int
    measure: str
    dataset: str
    conditions: Mapping[str, str]


# The publisher's dataset codes, with the dimension filters that select each country's annual total.
_MIGRATION_FILTERS = {
    "freq": "A",
    "unit": "NR",
    "sex": "T",
    "age": "TOTAL",
    "agedef": "COMPLET",
    "citizen": "TOTAL",
}
_MEAN_POPULATION_FILTERS = {"freq": "A", "indic_de": "AVG"}
_REAL_GDP_PER_CAPITA_FILTERS = {"freq": "A", "unit": "CLV10_EUR_HAB", "na_item": "B1GQ"}
_UNEMPLOYMENT_FILTERS = {
    "freq": "A",
    "unit": "PC",
    "sex": "T",
    "age": "Y15-74",
    "citizen": "TOTAL",
}
SOURCES = (
    Source(1, IMMIGRATION, "migr_imm1ctz", _MIGRATION_FILTERS),
    Source(2, EMIGRATION, "migr_emi1ctz", _MIGRATION_FILTERS),
    Source(3, POPULATION, "demo_gind", _MEAN_POPULATION_FILTERS),
    Source(4, GDP, "nama_10_pc", _REAL_GDP_PER_CAPITA_FILTERS),
    Source(5, UNEMPLOYMENT, "lfsa_urgan", _UNEMPLOYMENT_FILTERS),
)


@dataclass(frozen=True)
class Study:
    """Configuration shared by loading, analysis and forecasting."""

    first_year: int = 2008
    last_year: int = 2024
    horizon: int = 5
    recent_span: int = 3
    sources: tuple[Source, ...] = SOURCES
    publisher: str = "Eurostat"
    place_dimension: str = "geo"
    citizen_dimension: str = "citizen"

    def __post_init__(self) -> None:
        if self.last_year < self.first_year or min(self.horizon, self.recent_span) < 1:
            raise ValueError(
                "A study needs at least one year of history and one to forecast"
            )

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def recent_years(self) -> range:
        return self.years[-self.recent_span :]

    @property
    def forecast_years(self) -> range:
        return range(self.last_year + 1, self.last_year + self.horizon + 1)

    @property
    def datasets(self) -> list[str]:
        return [source.dataset for source in self.sources]

    def only(self, *measures: str) -> Self:
        """Return a copy of the study with only the sources for the given measures."""
        return replace(
            self, sources=tuple(s for s in self.sources if s.measure in measures)
        )


DEFAULT_STUDY = Study()
