"""URL templates and parsing conventions for the crawled sites.

Like the cleaning rules, this is configuration only. Pass a custom ``Sites`` to the extraction to read another crawl.
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Sites:
    """Configuration for the city directory, the per-city ad sites and the fuel-economy site."""

    # URL template for a city's first result page. Spaces and dots are stripped from the city name.
    ads_url: str = "https://{city}.ads.example/search/cars"
    # URL template for a page of a model's fuel-economy results. Only spaces in the names are escaped.
    fuel_url: str = (
        "https://fuel.example/search?year1=1984&year2=2021&make={make}&baseModel={model}&pageno={page}"
    )
    fuel_pages: int = 1
    # Default MPG for a vehicle whose page lists none.
    unknown_mpg: int | None = 0
    # Directories list areas in two units under one header, so cells with this unit are dropped; None keeps all cells.
    metric_unit: str | None = "km"
    # Footnote regex stripped from directory cells and headers: on each line, everything from the first [ to the last ].
    footnote: str = r"\[[^\n]+\]"

    def __post_init__(self):
        if self.ads_url.count("{city}") != 1 or self.ads_url.endswith("{city}"):
            raise ValueError("the URL of the ads needs {city} once, and not at its end")
        if self.fuel_pages < 1 or (
            self.fuel_pages > 1 and "{page}" not in self.fuel_url
        ):
            raise ValueError(
                "one fuel-economy page is read at least, and more need {page} in their URL"
            )

    @property
    def ads_url_pattern(self) -> str:
        """Regex matching the city search URL that prefixes any result page URL."""
        return r"\A" + "[^.]*?".join(map(re.escape, self.ads_url.split("{city}")))
