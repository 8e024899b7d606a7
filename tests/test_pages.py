"""Test page queries against the standard library's HTML parser. Pages built here are synthetic."""

from collections import Counter, defaultdict

from flaresight.functions.headings import MONTH_NAMES
from flaresight.queries import merges, pages
from flaresight.schemas import POST_FIELDS
from tests.brute_force import (
    select_fields,
    read_fetches,
    read_table_rows,
    normalize_locations,
)
from tests.builders import payload
from tests.compare import assert_same_rows, to_records


def get_links_with_latest_pages(data_dir: str) -> list[tuple[dict, dict | None]]:
    latest = {fetch["url"]: fetch for fetch in read_fetches(data_dir)}
    return [
        (link, latest.get(link["url"]))
        for link in read_table_rows(data_dir, "post_links")
    ]


def get_decisive_fetch_histories(data_dir: str) -> list[list[dict]]:
    histories = defaultdict(list)
    for fetch in read_fetches(data_dir):
        if fetch["is_post"] or fetch["state"] == "dead":
            histories[fetch["url"]].append(fetch)
    return list(histories.values())


def test_page_titles(spark, any_dir):
    expected = select_fields(read_fetches(any_dir), "fetch_id", "title", "state")
    assert_same_rows(pages.page_titles(spark, any_dir), expected)


def test_page_meta_titles(spark, any_dir):
    expected = select_fields(read_fetches(any_dir), "fetch_id", "n_tags", "metadata")
    assert_same_rows(pages.page_meta_titles(spark, any_dir), expected)


def test_page_media_fields(spark, any_dir):
    expected = select_fields(
        read_fetches(any_dir), "fetch_id", "urllink", "isvideo", "location", "place"
    )
    actual = normalize_locations(to_records(pages.page_media_fields(spark, any_dir)))
    assert_same_rows(actual, expected)


def test_extract_posts_uses_latest_page_per_link(spark, any_dir):
    posts = [
        link | page
        for link, page in get_links_with_latest_pages(any_dir)
        if page and page["is_post"]
    ]
    actual = normalize_locations(to_records(pages.job_extract_posts(spark, any_dir)))
    assert_same_rows(actual, select_fields(posts, "link_id", *POST_FIELDS))


def test_scrape_yield_by_hashtag(spark, any_dir):
    def get_outcomes(page: dict | None) -> list[str]:
        if page is None:
            return ["unresolved"]
        if page["state"] == "dead" and page["complete"]:
            return ["dead", "dead_with_post"]
        if page["state"] != "live":
            return [page["state"]]
        if page["metadata"] is None:
            return ["no_metadata"]
        return ["posts" if page["complete"] else "no_media"]

    counts_by_hashtag = defaultdict(Counter)
    for link, page in get_links_with_latest_pages(any_dir):
        counts_by_hashtag[link["hashtag"]].update(["links", *get_outcomes(page)])
    names = "links unresolved no_title dead no_metadata no_media posts dead_with_post".split()
    expected = [
        {"hashtag": hashtag} | {f"n_{name}": counts[name] for name in names}
        for hashtag, counts in counts_by_hashtag.items()
    ]
    assert_same_rows(pages.scrape_yield_by_hashtag(spark, any_dir), expected)


def test_upsert_posts_by_url(spark, any_dir):
    posts = [
        history[-1]
        for history in get_decisive_fetch_histories(any_dir)
        if history[-1]["is_post"]
    ]
    expected = select_fields(
        posts, "url", "fetch_id", "fetched_at", "metadata", "isvideo", "urllink"
    )
    assert_same_rows(merges.upsert_posts_by_url(spark, any_dir), expected)


def test_vanished_posts(spark, any_dir):
    expected = []
    for history in get_decisive_fetch_histories(any_dir):
        dead_times = []
        while history and not history[-1]["is_post"]:
            dead_times.append(history.pop()["fetched_at"])
        if history and dead_times:
            times = {
                "last_live_at": history[-1]["fetched_at"],
                "first_dead_at": dead_times[-1],
            }
            expected.append(
                select_fields(history, "url", "urllink")[-1]
                | times
                | {"n_dead": len(dead_times)}
            )
    assert expected
    assert_same_rows(pages.vanished_posts(spark, any_dir), expected)


def test_top_places_by_month(spark, any_dir):
    image_urls = defaultdict(set)
    for fetch in read_fetches(any_dir):
        tokens = fetch["metadata"].split() if fetch["is_post"] else []
        if (
            len(tokens) >= 6
            and tokens[-6] in MONTH_NAMES
            and fetch["place"] is not None
        ):
            if tokens[-5].partition(",")[0].isdigit() and tokens[-4].isdigit():
                image_urls[MONTH_NAMES.index(tokens[-6]) + 1, fetch["place"]].add(
                    fetch["urllink"]
                )
    expected = []
    for month in range(1, 13):
        ranked = sorted(
            (-len(urls), place) for (m, place), urls in image_urls.items() if m == month
        )
        expected += [
            {"month": month, "place_rank": rank, "place": place, "n_posts": -neg_count}
            for rank, (neg_count, place) in enumerate(ranked[:10], start=1)
        ]
    assert_same_rows(pages.top_places_by_month(spark, any_dir), expected)
