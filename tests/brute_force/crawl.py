"""Pure-Python reference implementations of the extraction queries. Each method is named after the query it mirrors."""

import re
from collections import defaultdict
from functools import cached_property

from tests.brute_force.dom import parse
from tests.support import stored

LABELS = {
    name.replace("paint ", "").replace(" ", "_"): f"{name}:"
    for name in "condition,cylinders,drive,fuel,odometer,size,title status,transmission,type,paint color".split(
        ","
    )
}
NULL_DETAILS = dict.fromkeys(["detail_page_id", "body", *LABELS])


def _sort_by_fetch_time(pages):
    return sorted(
        (page for page in pages if page["html"] is not None),
        key=lambda p: (p["fetched_at"], p["page_id"]),
    )


def _latest_by_url(pages):
    return {page["url"]: page for page in _sort_by_fetch_time(pages)}


def _filter_valid(rows):
    return [row for row in rows or [] if not row["reason"]]


def _parse_table_rows(page):
    def clean_cell(cell):
        return re.sub(r"\[.+\]", "", cell.text.rstrip())

    tables = [
        t
        for t in parse(page["html"]).all("table")
        if "wikitable sortable" in t.attributes.get("class", "")
    ]
    rows = []
    for table_pos, table in enumerate(tables):
        headers = [clean_cell(header) for header in table.all("th")]
        for pos, row in enumerate(table.all("tr")[1:]):
            cells = [
                clean_cell(cell) for cell in row.all("td") if "km" not in cell.text
            ]
            reason = "too_many_cells" if len(cells) > len(headers) else None
            cells += [None] * (len(headers) - len(cells))
            position = {"table_pos": table_pos, "row_pos": pos, "pos": pos}
            rows.append(
                page | position | {"headers": headers, "cells": cells, "reason": reason}
            )
    return rows if tables else None


def _parse_cards(page):
    result_list = parse(page["html"]).first("ul", "rows")
    cards = []
    for pos, item in enumerate(result_list.all("li") if result_list else []):
        time = item.first("time", "result-date")
        link = item.first("a", "result-title hdrlnk")
        price = item.first("span", "result-price")
        neighborhood = item.first("span", "result-hood")
        card = {
            "date": time and time.attributes.get("datetime"),
            "title": link and link.text,
            "ad_url": link and link.attributes.get("href"),
            "price": price and price.text.replace("$", ""),
            "alt_loc": neighborhood
            and neighborhood.text.replace("(", "").replace(")", ""),
        }
        errors = {
            "no_time": card["date"] is None,
            "no_title": link is None,
            "no_link": not card["ad_url"],
        }
        reason = next(filter(errors.get, errors), None)
        cards.append(
            card
            | {
                "page_id": page["page_id"],
                "card_pos": pos,
                "pos": pos,
                "reason": reason,
            }
        )
    return result_list and cards


def _parse_details(page):
    root = parse(page["html"])
    section = root.first("section", key="postingbody")
    details = {
        "body": section
        and section.text.replace("QR Code Link to This Post", "").lstrip()
    }
    for span in root.all("span"):
        for name in [name for name, label in LABELS.items() if label in span.text][:1]:
            details[name] = span.text.strip().replace(LABELS[name], "")
    return NULL_DETAILS | details | {"detail_page_id": page["page_id"]}


def _parse_vehicles(page):
    table = parse(page["html"]).first("table", "cars display responsive stickyHeader")
    if table is None:
        return None
    rows = table.all("tr", "ymm-row")
    mpg_values = [cell.text.strip() for cell in table.all("td", "mpg-comb")] + [
        "0"
    ] * len(rows)
    vehicles = []
    for pos, (row, mpg) in enumerate(zip(rows, mpg_values)):
        link = row.first("a")
        config = row.first("span", "config")
        vehicle = {
            "year": (
                int(link.text[:4]) if link and re.match("[0-9]{4}", link.text) else None
            ),
            "config": config and config.text,
            "mpg": int(mpg) if re.fullmatch("[0-9]{1,9}", mpg) else None,
            "reason": "no_link" if not link else None if config else "no_config",
        }
        vehicles.append(
            vehicle | {"page_id": page["page_id"], "row_pos": pos, "pos": pos}
        )
    return vehicles


class Crawl:
    def __init__(self, data_dir):
        page_types = ("directory", "result", "ad", "menu", "fuel")
        self.pages = {
            page_type: stored(data_dir, f"{page_type}_pages")
            for page_type in page_types
        }
        self.pages["ad"] = list(
            {page["page_id"]: page for page in self.pages["ad"]}.values()
        )

    @cached_property
    def _details_by_url(self):
        return {
            url: _parse_details(page)
            for url, page in _latest_by_url(self.pages["ad"]).items()
        }

    def _paired(self, page):
        return [
            card | self._details_by_url.get(card["ad_url"], NULL_DETAILS)
            for card in _filter_valid(_parse_cards(page))
        ]

    def _walk(self, seed):
        latest_pages = _latest_by_url(self.pages["result"])
        visited = {}
        url = seed["seed_url"]
        while url in latest_pages and url not in visited:
            visited[url] = latest_pages[url]
            link = parse(latest_pages[url]["html"]).first("a", "button next")
            if not (link and link.attributes.get("href")):
                return list(visited.values()), "last_page"
            url = seed["seed_url"] + link.attributes["href"]
        return list(visited.values()), (
            "loop" if url in visited else "missing_page" if visited else "no_start"
        )

    def html_tables(self):
        return [
            row
            for page in self.pages["directory"]
            for row in _filter_valid(_parse_table_rows(page))
        ]

    def first_table(self):
        def get_cell(row, header):
            return (
                row["cells"][row["headers"].index(header)]
                if header in row["headers"]
                else None
            )

        return [
            row
            | {
                header.lower(): get_cell(row, header)
                for header in ("City", "State", "Population")
            }
            for row in self.html_tables()
            if row["table_pos"] == 0
        ]

    def city_urls(self):
        latest_page_ids = {
            page["page_id"] for page in _latest_by_url(self.pages["directory"]).values()
        }
        return [
            {
                "seed_page_id": row["page_id"],
                "seed_pos": row["row_pos"],
                "city": row["city"],
                "state": row["state"],
            }
            | {
                "seed_url": f"https://{row['city'].replace(' ', '').replace('.', '')}.ads.example/search/cars"
            }
            for row in sorted(
                self.first_table(), key=lambda row: (row["page_id"], row["row_pos"])
            )
            if row["page_id"] in latest_page_ids and row["city"]
        ]

    def follow_page_links(self):
        return [
            seed | page | {"page_no": page_no}
            for seed in self.city_urls()
            for page_no, page in enumerate(self._walk(seed)[0], start=1)
        ]

    def listing_cards(self):
        return [
            card
            for page in self.pages["result"]
            for card in _filter_valid(_parse_cards(page))
        ]

    def ad_body(self):
        return [page | _parse_details(page) for page in self.pages["ad"]]

    ad_attributes = ad_body

    def join_ad_details(self):
        return [card for page in self.pages["result"] for card in self._paired(page)]

    def upsert_ad_details(self):
        first_fetched_at = {
            page["url"]: page["fetched_at"]
            for page in reversed(_sort_by_fetch_time(self.pages["ad"]))
        }
        latest_pages = _latest_by_url(self.pages["ad"])
        return [
            page | _parse_details(page) | {"first_fetched_at": first_fetched_at[url]}
            for url, page in latest_pages.items()
        ]

    def ad_edit_history(self):
        histories = defaultdict(list)
        for page in {
            (page["url"], page["fetched_at"]): page
            for page in _sort_by_fetch_time(self.pages["ad"])
        }.values():
            content = {
                name: value
                for name, value in _parse_details(page).items()
                if name != "detail_page_id"
            }
            removed, versions = (
                parse(page["html"]).first("div", "removed") is not None,
                histories[page["url"]],
            )
            changed = sorted(
                name
                for name in content
                if versions and content[name] != versions[-1][name]
            )
            if not versions or changed or removed != versions[-1]["removed"]:
                if versions:
                    versions[-1]["valid_to"] = page["fetched_at"]
                metadata = {
                    "version_no": len(versions) + 1,
                    "valid_from": page["fetched_at"],
                    "valid_to": None,
                }
                versions.append(
                    page
                    | content
                    | metadata
                    | {"removed": removed, "changed_columns": changed, "fetches": 0}
                )
            versions[-1] |= {
                "last_seen_at": page["fetched_at"],
                "fetches": versions[-1]["fetches"] + 1,
            }
        return [version for versions in histories.values() for version in versions]

    def extract_listings(self):
        ads = [
            page | card
            for page in self.follow_page_links()
            for card in self._paired(page)
        ]
        return [ad | {"row_id": row_id} for row_id, ad in enumerate(ads)]

    def crawl_coverage(self):
        report = []
        for seed in self.city_urls():
            pages, stop_reason = self._walk(seed)
            cards = [card for page in pages for card in self._paired(page)]
            counts = {
                "pages": len(pages),
                "cards": len(cards),
                "rejected_cards": sum(len(_parse_cards(page) or []) for page in pages)
                - len(cards),
                "cards_without_detail": sum(
                    card["detail_page_id"] is None for card in cards
                ),
            }
            report.append(seed | counts | {"stop_reason": stop_reason})
        return report

    def split_bad_records(self):
        parsers = {
            "directory": _parse_table_rows,
            "result": _parse_cards,
            "fuel": _parse_vehicles,
            "ad": lambda _: [],
        }
        rejects = []
        for page_type, parser in parsers.items():
            for page in self.pages[page_type]:
                rows = parser(page)
                if page["html"] is None or rows is None:
                    rows = [
                        page
                        | {
                            "pos": -1,
                            "reason": (
                                "fetch_failed" if page["html"] is None else "no_content"
                            ),
                        }
                    ]
                rejects += [
                    {"table_pos": -1, "source": f"{page_type}_pages"} | row
                    for row in rows
                    if row["reason"]
                ]
        return rejects

    def make_model_catalog(self):
        menus = {}
        for page in _sort_by_fetch_time(self.pages["menu"]):
            makes, models = (
                parse(page["html"]).first("select", key=key)
                for key in ("mnuMake", "mnuModel")
            )
            options = makes.all("option") if makes else []
            selected_pos = next(
                (
                    pos
                    for pos, option in enumerate(options)
                    if "selected" in option.attributes
                ),
                0,
            )
            if selected_pos:
                menus[options[selected_pos].text.strip()] = selected_pos, (
                    models.all("option") if models else []
                )
        return [
            {
                "make_pos": make_pos,
                "make": make,
                "model_pos": pos,
                "model": option.text.strip(),
            }
            for make, (make_pos, options) in menus.items()
            for pos, option in enumerate(options)
            if pos and option.text.strip()
        ]

    def model_urls(self):
        latest_pages = _latest_by_url(self.pages["fuel"])
        rows = []
        for row in self.make_model_catalog():
            query_params = f"make={row['make']}&baseModel={row['model']}".replace(
                " ", "%20"
            )
            url = f"https://fuel.example/search?year1=1984&year2=2021&{query_params}&pageno=1"
            rows.append(
                row | latest_pages.get(url, {"url": url, "page_id": None, "html": None})
            )
        return rows

    def fuel_economy_rows(self):
        return [
            vehicle
            for page in self.pages["fuel"]
            for vehicle in _filter_valid(_parse_vehicles(page))
        ]

    def extract_fuel_economy(self):
        models = sorted(
            self.model_urls(),
            key=lambda row: (row["make_pos"], row["make"], row["model_pos"]),
        )
        vehicles = [
            model | vehicle
            for model in models
            for vehicle in _filter_valid(_parse_vehicles(model))
        ]
        return [
            vehicle | {"row_id": row_id}
            for row_id, vehicle in enumerate(vehicles, start=1)
        ]
