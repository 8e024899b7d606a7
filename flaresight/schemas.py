"""Input table schemas and column groups shared across jobs."""

MEASURES = ("dursec", "peakcpers", "totalpeakcnts", "lpeakenergy", "hpeakenergy")
FLARE_FEATURES = ("flareid", *MEASURES)
REVIEW_FIELDS = (*FLARE_FEATURES, "label")

# Maps each flare field in a match record to the corresponding measure column.
MATCH_MEASURES = {
    "ftpcs": "totalpeakcnts",
    "fdur": "dursec",
    "fpeakcountps": "peakcpers",
    "flenergy": "lpeakenergy",
    "fhenergy": "hpeakenergy",
}
MATCH_FIELDS = (*MATCH_MEASURES, "imonth")
MONTH_FEATURES = ("ftpcs", "fdur", "flenergy", "fhenergy")
RECORD_FIELDS = (*MONTH_FEATURES, "imonth")
MONTHS = tuple(range(1, 13))

POST_FIELDS = ("metadata", "location", "isvideo", "urllink")

TABLES = {
    "flare_catalogue": """
        row_id bigint, flareid bigint, date_serial double, start_time string, peak_time string,
        end_time string, dursec double, peakcpers double, totalpeakcnts double, energy_band string,
        x_pos int, y_pos int, radial int, active_region int, flags array<string>,
        lpeakenergy double, hpeakenergy double, datemode int, received_at timestamp
    """,
    "reviewed_flares": """
        flareid bigint, dursec bigint, peakcpers bigint, totalpeakcnts bigint,
        lpeakenergy bigint, hpeakenergy bigint, label int
    """,
    "workbooks": """
        workbook_id bigint, kind string, file_name string, received_at timestamp, content binary
    """,
    "post_links": "link_id bigint, url string, hashtag string, collected_at timestamp",
    "post_pages": "fetch_id bigint, url string, fetched_at timestamp, http_status int, html string",
    "post_lines": "line_id bigint, hashtag string, scraped_at timestamp, line string",
    "match_lines": "line_id bigint, written_at timestamp, line string",
    "flare_scores": """
        run_id bigint, split string, candidate int, fold int, sample_id bigint,
        label int, score double, prediction int
    """,
    "month_scores": """
        run_id bigint, split string, candidate int, fold int, sample_id bigint,
        label int, prediction int, probabilities array<double>
    """,
}
