"""Small edge-case tables, skewed so that one key holds about a third of each table's rows.

All data is synthetic, and the malformed lines, pages and files are intentional.
"""

import math
from datetime import date, timedelta
from random import Random

from flaresight.schemas import MEASURES
from tests import builders as make

BIGINT_LIMIT = 2**63

ODD_POST_LINES = [
    None,
    "",
    "null",
    "[]",
    f"[{make.post_json()}]",
    make.post_json()[:-9],
    make.post_json() + " trailing",
    make.post_json() + make.post_json(),
    make.post_json().replace('"', "'"),
    f"  {make.post_json()}\t",
    make.post_json(urllink=None),
    make.post_json(urllink=7),
    make.post_json(urllink=""),
    make.post_json(metadata=["Mar", "10,", "2015"]),
    make.post_json(metadata="Photo"),
    make.post_json(metadata="Mar 10 2015 at 1am UTC"),
    make.post_json(metadata="　May 1, 1999 trip\nMar 10, 2015 at 1am UTC "),
    make.post_json(metadata="word " * 20_000 + make.heading("Mar 10, 2015")),
    *(make.post_json(isvideo=value) for value in (1, 2, -1, 1.0, "1", True, None)),
    *map(
        make.post_json,
        [
            "Feb 30, 2015",
            "Feb 27, 2015",
            "Feb 28, 2016",
            "Feb 29, 2015",
            "Mar 0, 2015",
            "Mar 30, 2015",
            "Dec 31, 2014",
            "Mar 010,x 2015",
            "Mar 999999999, 2015",
            "Mar 1234567890, 2015",
            "Mar 10th, 2015",
            "Mar ١٠, 2015",
            "Mar 10, 15",
            "Mar 10, 12015",
            "Mar 10, 2015,",
            "Mar 10, -2015",
            "mar 10, 2015",
            "March 10, 2015",
        ],
    ),
]

ODD_MATCH_LINES = [
    None,
    "",
    "[1]",
    make.match_json()[:-4],
    make.match_json() + "}",
    make.match_json().replace("fdur", "FDUR"),
    *(make.match_json(imonth=month) for month in (0, 13, 12.9, "7", 0.5, 2**40)),
    *(make.match_json(fpeakcountps=value) for value in (None, "n/a", [1])),
    *(
        make.match_json(ftpcs=value)
        for value in (
            -7.9,
            4e9,
            1e19,
            BIGINT_LIMIT - 1,
            BIGINT_LIMIT,
            " +12 ",
            "\t12",
            "12.5",
            "",
            True,
            None,
            {},
        )
    ),
]

NOT_FOUND_PAGE = "<title>Page Not Found</title>"
RATE_LIMITED_PAGE = "<title>Please wait</title>"
ODD_PAGES = [
    None,
    "",
    NOT_FOUND_PAGE,
    RATE_LIMITED_PAGE,
    make.page_html("Nottingham sky"),
    make.page_html("not bad"),
    make.page_html("N&#111;t here"),
    make.page_html(""),
    make.page_html(date="undated"),
    make.page_html(display_src=None),
    make.page_html(display_src=5),
    make.page_html(is_video=True, location={"name": 5}),
    make.page_html(is_video="true", location="somewhere"),
    make.page_html().replace("}]}}", "}]}"),
    make.page_html().replace("}]}}", "}]}} {}"),
    make.page_html().replace("og:title", "title"),
    make.page_html().replace("<script>", "<script> "),
    make.page_html().replace("<body>", "<meta property='card:TITLE'>"),
    make.page_html().replace(
        "<body>", "<META\nCONTENT = 'a > &amp;lt; &nbsp;' PROPERTY=x:Title>"
    ),
    "<!-- <title>Not</title> --><script>'<title>Not</title>'</script>"
    + make.page_html(),
    "<script>window._sharedData = broken;</script>" + make.page_html(),
    "<p>text</p>" * 20_000 + make.page_html(),
]


def _random_date(rng: Random) -> date:
    storm_date = date(2015, 3, 10)
    return (
        storm_date
        if rng.random() < 1 / 3
        else storm_date + timedelta(rng.randint(-100, 400))
    )


def _build_catalogue(rng: Random) -> list[dict]:
    edge_case_numbers = (
        None,
        math.nan,
        math.inf,
        -math.inf,
        1e19,
        float(BIGINT_LIMIT),
        -1.5,
        4e9,
        99.9,
    )
    edge_case_serials = (
        None,
        math.nan,
        math.inf,
        -1.0,
        0.0,
        1.0,
        60.0,
        61.0,
        42074.999999,
        20150312.0,
    )
    edge_case_fields = [
        {"flareid": None},
        {"datemode": 2},
        {"day": "2004-02-29"},
        {"day": "9999-12-31"},
        {"date_serial": make.date_serial("9999-12-31") + 1},
        *({name: value} for name in MEASURES[::2] for value in edge_case_numbers),
        *(
            {"date_serial": value, "datemode": mode}
            for value in edge_case_serials
            for mode in (0, 1)
        ),
    ]
    energy_bands = [(3.0, 6.0), (5.9, 11.9), (6.0, 11.0), (5.0, 12.0)]
    energy_bands += [(12.0, 25.0), (25.0, 49.0), (25.0, 50.0)]
    typical_fields = [
        {
            "flareid": rng.choice([7, rng.randint(1, 150), rng.randint(1, 150)]),
            "day": str(_random_date(rng) + timedelta(2)),
            "dursec": float(rng.randint(10, 900)),
            "peakcpers": rng.choice([20.0, 99.0, 100.0, 400.0]),
            "totalpeakcnts": rng.choice(
                [29_999.0, 30_000.0, float(rng.randint(1, 150_000))]
            ),
            "received_at": make.at(
                rng.randint(2014, 2017), seconds=rng.choice([-1, 0])
            ),
            **dict(zip(["lpeakenergy", "hpeakenergy"], rng.choice(energy_bands))),
        }
        for _ in range(300)
    ]
    row_ids = [
        -BIGINT_LIMIT,
        BIGINT_LIMIT - 2,
        BIGINT_LIMIT - 1,
        *rng.sample(range(-(10**15), 10**15), 400),
    ]
    return [
        make.flare(row_id, **fields)
        for row_id, fields in zip(row_ids, edge_case_fields + typical_fields)
    ]


def _build_reviews(rng: Random, catalogue: list[dict]) -> list[dict]:
    rows = [
        make.review(
            row["flareid"], dursec=rng.randint(1, 9), label=rng.choice([0, 1, 1])
        )
        for row in catalogue[:90]
    ]
    edge_case_rows = [
        make.review(7, dursec=None),
        make.review(999, label=None),
        make.review(998, label=2),
    ]
    return rows + rows[:5] + edge_case_rows + [make.review(997)] * 2


def _build_post_lines(rng: Random) -> list[dict]:
    typical_lines = [
        make.post_json(
            f"{_random_date(rng):%b %d, %Y}",
            urllink=f"image-{rng.randint(1, 150)}",
            isvideo=rng.randint(0, 1),
        )
        for _ in range(200)
    ]
    return [
        make.post_line(
            line_id,
            line,
            hashtag=rng.choice(["glow", "Glow", None]),
            scraped_at=make.at(
                rng.randint(2015, 2018), days=rng.choice([-1e-5, 0, 75.9, 76])
            ),
        )
        for line_id, line in zip(
            rng.sample(range(2**60), 400), ODD_POST_LINES + typical_lines
        )
    ]


def _random_url(rng: Random) -> str:
    return f"https://photos.example.com/{rng.choice([0, *rng.sample(range(90), 2)])}"


def _build_pages(rng: Random) -> list[dict]:
    locations = [
        "Åsa",
        "Zed",
        "ant",
        "Ａ wide",
        "\U0001f30c bay",
        *(f"Lake {n}" for n in range(9)),
    ]
    typical_pages = [
        (
            rng.choice([NOT_FOUND_PAGE, NOT_FOUND_PAGE, RATE_LIMITED_PAGE, None])
            if rng.random() < 0.35
            else make.page_html(
                date=f"{_random_date(rng):%b %d, %Y}",
                display_src=f"image-{rng.randint(1, 90)}",
                location={"id": "1", "name": rng.choice(locations)},
            )
        )
        for _ in range(240)
    ]
    statuses = [200, 404, 503]
    rows = [
        make.fetch(-i, f"odd-{i}", html) for i, html in enumerate(ODD_PAGES, start=1)
    ]
    rows += [
        make.fetch(
            i, _random_url(rng), html, 6 * rng.randint(0, 30), rng.choice(statuses)
        )
        for i, html in enumerate(typical_pages)
    ]
    return rows + rng.sample(rows, 40)


def _build_links(rng: Random) -> list[dict]:
    urls = [None, "", " https://photos.example.com/0", "HTTPS://PHOTOS.EXAMPLE.COM/0"]
    urls += [f"odd-{i}" for i in range(len(ODD_PAGES) + 1)] + [
        _random_url(rng) for _ in range(200)
    ]
    return [
        make.link(
            link_id,
            url,
            6 * rng.randint(-5, 30) + rng.choice([0, 0, 1e-4, -1e-4]),
            rng.choice(["glow", "Glow", None]),
        )
        for link_id, url in enumerate(urls)
    ]


def _build_workbooks() -> list[dict]:
    cells = make.flare_cells
    flares_xlsx = make.xlsx(
        [
            cells(7, dursec=1),
            cells(7, dursec=2.9, date="text"),
            cells(" 500 ", date=60, total="-3"),
            cells(501, dursec="12.5"),
            cells(502, total=1e19),
            cells(503)[:8],
            [None, None, "a note"],
        ]
    )
    links_xlsx = make.xlsx(
        [["https://photos.example.com/0", "x"], [5], [" new "], [None, "x"], [" new "]]
    )
    flares_1904_xlsx = make.xlsx(
        [cells(500, date=1), cells(8, low=3, high=6)], date1904="true"
    )
    return [
        make.workbook(1, "flares", flares_xlsx, hours=17_544),
        make.workbook(2, "flares", flares_xlsx),
        make.workbook(3, "flares", flares_1904_xlsx),
        make.workbook(4, "flares", flares_xlsx[:200]),
        make.workbook(5, "flares", make.xlsx([]), hours=5),
        make.workbook(6, "links", links_xlsx, hours=-900),
        make.workbook(7, "links", links_xlsx),
        make.workbook(8, "links", None),
        make.workbook(9, "other", flares_xlsx, hours=9),
    ]


def _build_score_log(rng: Random, make_outcome) -> list[dict]:
    rows = []
    for sample_id in range(600):
        split = rng.choice(["validation", "validation", "test", "train", "Test"])
        cv_fields = {
            "candidate": rng.choice([0, 1, 2, None]),
            "fold": rng.choice([0, 1, 2, None]),
        }
        run_id = rng.choice([1, 1, 2, rng.randint(3, 9)])
        key_fields = {"run_id": run_id, "split": split, "sample_id": sample_id}
        rows.append(
            key_fields | (cv_fields if split == "validation" else {}) | make_outcome()
        )
    return rows + rng.sample(rows, 60) + [rows[0]] * 200


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables deterministically from a fixed seed."""
    rng = Random(1)

    def make_flare_outcome() -> dict:
        edge_case_score = rng.choice(
            [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.5, 0.5, 7.0]
        )
        return {
            "label": rng.choice([0, 0, 0, 1, 1, 2, None]),
            "prediction": rng.choice([0, 0, 1, 1, -1, None]),
            "score": rng.choice([edge_case_score, rng.random()]),
        }

    def make_month_outcome() -> dict:
        probabilities = [rng.choice([0.0, 0.3, rng.random() * 0.6]) for _ in range(11)]
        tail = rng.choice(
            [[0.1], [0.7], [1.0], [1.5], [None], [math.nan], [], [0.1, 0.1]]
        )
        return {
            "label": rng.choice([1, 2, 12, 12, 0, 13, None]),
            "prediction": rng.choice([1, 2, 3, 12, None]),
            "probabilities": None if rng.random() < 0.05 else probabilities + tail,
        }

    catalogue = _build_catalogue(rng)
    records = [
        make.match_json(ftpcs=rng.randint(1, 60), fdur=100 * month, imonth=month)
        for month in rng.choices([1, 3, 12], [50, 50, 1], k=240)
    ]
    lines = ODD_MATCH_LINES + records + records[:1] * 120
    return {
        "flare_catalogue": catalogue,
        "reviewed_flares": _build_reviews(rng, catalogue),
        "workbooks": _build_workbooks(),
        "post_links": _build_links(rng),
        "post_pages": _build_pages(rng),
        "post_lines": _build_post_lines(rng),
        "match_lines": make.match_lines(lines, make.at(2016, seconds=-1))
        + make.match_lines(lines[:60], make.at(2016), first=1000),
        "flare_scores": _build_score_log(rng, make_flare_outcome),
        "month_scores": _build_score_log(rng, make_month_outcome),
    }
