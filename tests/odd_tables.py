"""Generators for a full set of small input tables with many edge-case values.

Everything here, including the malformed markup and corrupted files, is synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import append_records

NAN, INFINITY = float("nan"), float("inf")
CATALOG = {
    "Chevrolet": ["Malibu", "Silverado", "Malibu"],
    "Dodge": ["Charger", "200"],
    "Ford": ["F150", "F250", "Focus ST", "Focus"],
    "Honda": ["Civic", "CR-V", "Civic Si"],
    "Mazda": ["3", "CX-5", "6"],
    "Mercedes-Benz": ["C-Class", "M"],
    "Oxford & Co.": ["Qz+", "(Long)", "Focus", "1.5"],
    "Ömer": ["Élan", "lan"],
    "Toyota": ["Camry"],
    "Volkswagen": ["Jetta"],
}
_WORDS = [
    *CATALOG,
    *(f"{make} {model}" for make, models in CATALOG.items() for model in models),
    *(model.upper() for models in CATALOG.values() for model in models),
    *"chevy crv mercedes vw frame f150 f-250 f250 f250, mazda3 mazda6 105".split(),
    *"2012 92015 2022 1950 98 05 65 1500 120k 85K 350k 085k 9k 2999k 16".split(),
    *"suv advantage pickup truck sub-compact rwd 4wd manual gas electric salvage clean cyl".split(),
    *[
        "mini van",
        "as new condition",
        "like new condition",
        "8 cylinders",
        "50 km",
        "parts only",
        "chevy malibu",
    ],
    *['"', "\\", ",", "\r\n", "\n", "\N{AUTOMOBILE}", "\xa0", "honda crv"],
]
_PRICES = [
    None,
    "",
    "call",
    "0",
    "4500",
    "4,500",
    "4500.0",
    "4500.000",
    "-250",
    "0750",
    "9" * 19,
    str(2**63 - 1),
]
_TIMESTAMPS = [
    *[
        None,
        "",
        "now",
        "2020-02-04",
        "2020-02-04 14:16",
        "2020-01-25 09:05",
        " 2020-2-30  9:05",
        "2020-13-13 25:61",
    ],
    *[
        "31/1/2020 10:00",
        "01/31/2020 10:00",
        "2/3/2020 1:2:3",
        "0000-01-01 00:00",
        "1500-02-29 12:00",
    ],
]
_ATTRIBUTE_VALUES = [
    None,
    None,
    None,
    "",
    " ",
    " SUV",
    "\xa0like\xa0new\xa0",
    " gas\n",
    " clean",
    " 8 cylinders",
]
_CATEGORICAL_COLUMNS = [
    "condition",
    "cylinders",
    "drive",
    "fuel",
    "size",
    "title_status",
    "transmission",
    "type",
    "color",
]
_STATES = [None, "", "Ohio", "ohio", "Iowa"]
AD_HEADER = "," + ",".join(map(str, range(18)))
FUEL_HEADER = ",0,1,2,3,4"


def timestamp_near_dst(hours):
    """Return a timestamp near the start of daylight saving time in the test time zone."""
    return datetime(2020, 3, 7, 0, 30) + timedelta(hours=hours)


def catalog_rows(catalog=CATALOG):
    return [
        {"make_pos": make_pos, "make": make, "model_pos": model_pos, "model": model}
        for make_pos, (make, models) in enumerate(catalog.items(), start=1)
        for model_pos, model in enumerate(models, start=1)
    ]


def _generate_raw_ads(pick):
    def build_text(word_limit):
        return pick.choice([" ", " ", ""]).join(
            pick.choices(_WORDS, k=pick.randrange(word_limit))
        )

    def build_ad():
        body = build_text(9).ljust(
            pick.choice([0, 0, 0, 0, 496, 499, 500, 999, 1000]), "\N{AUTOMOBILE}"
        )
        return {
            "price": pick.choice(_PRICES),
            "state": pick.choice(_STATES),
            "title": pick.choice([None, build_text(3), build_text(5), build_text(5)]),
            "body": pick.choice([None, body, body, body]),
            "odometer": pick.choice(
                [None, NAN, 0.0, -5.0, 300.9, 301.0, 1e12, INFINITY]
            ),
            **{name: pick.choice(_ATTRIBUTE_VALUES) for name in _CATEGORICAL_COLUMNS},
        }

    ads = [{}, {"title": "2012", "odometer": NAN}, {"title": "2012"}, {"body": "2012"}]
    ads += [{"title": "2012", "odometer": zero} for zero in (0.0, -0.0)] + [
        build_ad() for _ in range(900)
    ]
    ads += [
        pick.choice(ads) | pick.choice([{}, {"price": pick.choice(_PRICES)}])
        for _ in range(200)
    ]
    ads += [
        {"title": "2012 Honda Civic", "price": pick.choice(_PRICES[3:6])}
        for _ in range(550)
    ]
    row_ids = pick.sample(range(-100, 10_000), len(ads) - 1) + [2**63 - 1]
    return [
        ad
        | {
            "row_id": row_id,
            "date": pick.choice(_TIMESTAMPS),
            "loaded_at": timestamp_near_dst(pick.randrange(60)),
        }
        | {
            "city": pick.choice([None, "Oak", "Elm"]),
            "alt_loc": pick.choice([None, "", "N/A", " east "]),
        }
        for ad, row_id in zip(ads, row_ids)
    ]


def _generate_archived_ads(pick):
    def build_ad(row_id):
        vehicle = pick.choice(catalog_rows()[::2])
        values = {
            "make": vehicle["make"],
            "model": vehicle["model"],
            "type": [
                "SUV",
                "suv",
                "",
                "\N{FULLWIDTH LATIN SMALL LETTER V}",
                "\N{AUTOMOBILE}",
            ][vehicle["make_pos"] % 5],
            "size": pick.choice(["compact", "full-size"]),
            "drive": ["fwd", "4wd", "rwd"][vehicle["make_pos"] // 4],
            "cylinders": "4 cylinders",
            "transmission": "manual",
            "fuel": pick.choice(["gas", "gas "]),
            "title_status": "clean",
            "year": pick.choice([999, 2012]),
            "condition": pick.choice(["good", "fair"]),
            "price": pick.choice([-1, 0, 1, 500, 501, 9000, 2**63 - 1, 2**63 - 2]),
            "odometer": pick.choice(
                [NAN, -0.5, 99_999.9, 500_000.0, 500_000.5, -3e9, INFINITY]
            ),
            "state": pick.choice(_STATES),
            "city": pick.choice(["Oak", "Elm"]),
            "date": date(2020, 3, pick.randrange(1, 9)),
            "time": pick.choice(
                ["09:05", " 9:05", "24:00", "23:60", "erday", "9:5", "", "12:30\n"]
            ),
        }
        return {"row_id": row_id} | {
            name: value for name, value in values.items() if pick.random() > 0.07
        }

    return [{"row_id": 2**62}] + [
        build_ad(row_id) for row_id in pick.sample(range(-50, 2000), 500)
    ]


def _generate_fuel_ratings(pick):
    return [
        {
            "row_id": row_id,
            "make": vehicle["make"],
            "model": pick.choice([None, vehicle["model"]]),
        }
        | {"year": pick.choice([None, 2012]), "config": pick.choice([None, "2 L"])}
        | {"mpg": pick.choice([None, 0, 20, 25])}
        for row_id, vehicle in enumerate(pick.choices(catalog_rows(), k=400))
    ]


def _generate_csv_exports(pick):
    fields = [
        "",
        '""',
        "N/A",
        '"nan"',
        " NA",
        "2012 Honda Civic",
        '"a,\r\n\r\nb ""c"""',
        "back\\",
        '"back\\"',
    ]
    fields += [
        " 85000.5 ",
        "-27.6",
        '"85,000"',
        "1e3",
        "2147483648",
        '5" lift',
        "lone\rreturn",
        '""""',
        "#x",
        "ñ",
    ]

    def build_record(num_fields):
        row_index = pick.choice(
            ["0", "1", "007", '"2"', "9" * 18, "9" * 19, "", "x", " 1", "3", "4"]
        )
        return ",".join(
            [
                row_index,
                *pick.choices(fields, k=num_fields + pick.choice([0, 0, 0, 0, -1, 1])),
            ]
        )

    def build_csv(header, num_fields):
        lines = [
            *pick.choice([[], [""]]),
            header,
            *(build_record(num_fields) for _ in range(25)),
            "",
            " ",
        ]
        ending = pick.choice(
            [
                "",
                "5" + "," * num_fields,
                "5" + "," * num_fields + '"cut\noff',
                "5" + "," * num_fields + "x\r",
            ]
        )
        return (
            "".join(line + pick.choice(["\n", "\r\n"]) for line in lines + lines[-4:])
            + ending
        )

    files = [("ads", build_csv(AD_HEADER, 18)) for _ in range(8)] + [
        ("fuel", build_csv(FUEL_HEADER, 5)) for _ in range(4)
    ]
    files += [
        ("ads", text)
        for text in (None, "", "\r\n\n", AD_HEADER, f"{FUEL_HEADER}\n1,,,,,\n", '"open')
    ]
    files += [
        ("boats", f"{FUEL_HEADER}\n1,,,,,\n"),
        ("fuel", '"","0","1",2,3,4\n1,a,b,2012.0,c,0'),
    ]
    named_files = [(f"{i}.csv", *file) for i, file in enumerate(files)]
    named_files += [
        named_files[0],
        named_files[0],
        named_files[12],
        named_files[13],
        ("0.csv", *files[1]),
    ]
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "kind": kind,
            "content": text,
            "loaded_at": timestamp_near_dst(0),
        }
        for file_id, (name, kind, text) in zip(
            pick.sample(range(-3, 2**40, 2**33), len(named_files)), named_files
        )
    ]


def _generate_fetch_rows(pick, pages):
    """Build page rows from (url, html) pairs, with unordered ids and many tied fetch timestamps."""
    return [
        {
            "page_id": page_id,
            "url": url,
            "html": html,
            "fetched_at": timestamp_near_dst(pick.randrange(25, 28)),
        }
        for page_id, (url, html) in zip(pick.sample(range(10_000), len(pages)), pages)
    ]


def _generate_directory_pages(pick):
    cities = [
        "St. Elm[1]",
        "St Elm",
        "Oak \n",
        "Ash",
        "Fir",
        "Yew",
        " Oak",
        "",
        "Nowhere",
        "A[1] b[2] c",
        "[]",
    ]
    rows = "".join(
        f"<tr><td>{pick.choice(_STATES[1:])}<td>26 km<sup>2</sup><TD><a>{city}</a>"
        for city in cities
    )
    rows += "<tr><tr><td>1<td>2<td>3<td>4"
    city_table = f"<table class='x wikitable sortable'><tr><th>State[a]<th>City<th>City{rows}</table>"
    other_table = "<table class='wikitable sortable'><tr><th>Town<tr><td>Oak</table>"
    pages = [
        ("a", city_table + other_table),
        ("a", None),
        ("b", other_table + city_table),
        ("c", "<table class='sortable wikitable'>"),
    ]
    return _generate_fetch_rows(
        pick,
        pages
        + [
            ("d", city_table),
            ("d", city_table),
            ("e", ""),
            ("f", "<table class='wikitable sortable'>"),
        ],
    )


def _generate_result_pages(pick):
    def build_card():
        valid_time_tag = "<time class='result-date' datetime='2020-02-04 14:16'></time>"
        time_tag = pick.choice(
            ["", "<time class=result-date></time>"] + 6 * [valid_time_tag]
        )
        href = pick.choice(
            [
                "",
                "href=''",
                "href=hot",
                "href=hot",
                *(f'href="ad?id={n}&amp;x"' for n in range(9)),
            ]
        )
        title = pick.choice(
            ["", "2012 Honda <b>Civic</b>", "98 Ford Focus &amp; more", "N/A"]
        )
        link = pick.choice(
            [""] + 6 * [f"<A {href} class='hdrlnk result-title'>{title}</A>"]
        )
        valid_price_tag = (
            f"<span class='old result-price'>${pick.randrange(999)}</span>"
        )
        price_tag = pick.choice(
            ["", "<span class='result-price'>$</span>", valid_price_tag]
        )
        return f"<li><p>{time_tag}{link}{price_tag}{pick.choice(['', '<span class=result-hood> (east (2))</span>'])}"

    def build_page(next_href):
        decoy = "<ul class='rows'><li></ul><a class='button next' href='?decoy'></a>"
        link = (
            ""
            if next_href is None
            else f"<a class='button next' href='{next_href}'>next</a>"
        )
        cards = "".join(build_card() for _ in range(pick.randrange(7)))
        lists = f"<ul class='rows'>{cards}</ul><ul class=rows>{build_card()}</ul>"
        return f"<script>'{decoy}'</script><!-- {decoy} -->{link}{lists}"

    pagination_by_site = {
        "StElm": {f"?s={n}" if n else "": f"?s={n + 1}" for n in range(12)},
        "Oak": {"": "?a", "?a": "?b", "?b": "?a", "?orphan": "?a"},
        "Ash": {"": ""},
        "Fir": {"?s=1": None},
        "Unlisted": {"": None},
    }
    pages = [
        (f"https://{site}.ads.example/search/cars{query}", html)
        for site, links in pagination_by_site.items()
        for query, next_href in links.items()
        for html in (build_page(next_href), pick.choice([None, build_page(next_href)]))
    ]
    return _generate_fetch_rows(
        pick,
        pages
        + [
            ("https://Yew.ads.example/search/cars", "<p>blocked"),
            ("elsewhere", build_page("?a")),
        ],
    )


def _generate_ad_pages(pick):
    spans = [
        "fuel: <b>gas</b>",
        "fuel: diesel",
        "engine size: 2.0",
        "drive:",
        "\xa0type: a type: b ",
        "Fuel: none",
    ]
    spans += [
        "<span>size: compact</span> <span>fuel: gas</span>",
        "odometer: 85000",
        "condition: like&nbsp;new",
    ]

    def build_page():
        attributes = "".join(
            f"<SPAN>{span}</SPAN>" for span in pick.choices(spans, k=4)
        )
        styled_body = "&nbsp;\n 120k, &quot;as is&quot;<br>\n<style>p {}</style>back\\ "
        body = pick.choice(["", styled_body, "a < b &lt;span&gt;"])
        section = f"<section id=postingbody><p>QR Code Link to This Post</p>{body}"
        return pick.choice(
            [
                None,
                "<div class=removed>gone</div>",
                attributes + section,
                f"{section}</section>{attributes}",
            ]
        )

    rows = _generate_fetch_rows(
        pick,
        [
            (url, build_page())
            for url in ["hot", *(f"ad?id={n}&x" for n in range(8))]
            for _ in range(3)
        ],
    )
    return rows + rows[::4]


def _generate_menu_pages(pick):
    def build_page(makes, selected_indices, model_options):
        make_options = "".join(
            f"<option{' selected' if n in selected_indices else ''}> {make}\n"
            for n, make in enumerate(makes)
        )
        return f"<select id=mnuMake>{make_options}</select><select id='mnuModel'><option>Model{model_options}</select>"

    makes = ["Make", "Ford", "Oxford &amp; Co.", "Honda", "Mazda"]
    pages = [build_page(makes, [1], "<option>Focus ST<option><option>F150<option>F150")]
    pages += [build_page(makes[::-1], [3], "<option>F150")]
    pages += [
        build_page(makes, [2, 3], "<option>Qz+ %s"),
        build_page(makes, [0, 3], "<option>Civic"),
        build_page(makes, [], "<option>X"),
    ]
    pages += [
        build_page(makes, [4], ""),
        build_page(["Make", "Honda"], [1], "<OPTION>Civic</OPTION>"),
        None,
        "",
    ]
    return _generate_fetch_rows(pick, [("menu", html) for html in pages])


def _generate_fuel_pages(pick):
    def build_row():
        link = pick.choice(
            [
                "",
                "<a>20x2 car</a>",
                "<a> 2012</a>",
                "<a>2012 car</a><a>1999</a>",
                "<a>201199</a>",
            ]
        )
        config = pick.choice(
            [
                "",
                "<span class=config></span>",
                *3 * ["<span class=config> 2 L, N/A</span>"],
            ]
        )
        mpg = pick.choice([None, " 32\n", "&mdash;", "", "1234567890", "007"])
        return f"<tr class=ymm-row><td>{link}{config}" + (
            "" if mpg is None else f"<tr><td class=mpg-comb>{mpg}"
        )

    def build_page():
        legend = "<table class=cars><tr><td class=mpg-comb>99</table>"
        return f"{legend}<table class='cars display responsive stickyHeader'>{''.join(build_row() for _ in range(8))}</table>"

    search_url = "https://fuel.example/search?year1=1984&year2=2021&make={}&baseModel={}&pageno={}".format
    urls = [
        search_url("Ford", "F150", 1),
        search_url("Ford", "Focus%20ST", 1),
        search_url("Oxford%20&%20Co.", "Qz+%20%s", 1),
    ]
    urls += [search_url("Honda", "Civic", 2)]
    return _generate_fetch_rows(
        pick,
        [(url, html) for url in urls for html in (build_page(), build_page(), None)]
        + [("blocked", "<p>no")],
    )


def write_input_tables(output_dir):
    """Write every input table to ``output_dir``. The generated data is deterministic."""
    generators = {
        "vehicle_catalog": lambda _: catalog_rows(),
        "raw_ads": _generate_raw_ads,
        "archived_ads": _generate_archived_ads,
        "fuel_ratings": _generate_fuel_ratings,
        "csv_exports": _generate_csv_exports,
        "directory_pages": _generate_directory_pages,
        "result_pages": _generate_result_pages,
        "ad_pages": _generate_ad_pages,
        "menu_pages": _generate_menu_pages,
        "fuel_pages": _generate_fuel_pages,
    }
    for table, generate in generators.items():
        append_records(output_dir, table, generate(random.Random(table)))
