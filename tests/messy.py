"""Generate seeded input tables with low-cardinality keys and many data quality issues.

All data is synthetic, and the malformed strings are intentional.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import LOCAL, format_timestamp

SITES = (
    ["MLA"] * 8
    + ["MLB"] * 4
    + ["MLM", None, "ZZZ", "mla", "MLB ", "", "a/b=c", "__HIVE_DEFAULT_PARTITION__"]
)
ROBOT_USER_AGENTS = ["CUBOT X30", "Java/17 wget", "Google Web Preview"]
USER_AGENTS = ["Browser/5.0 Mobile"] * 12 + [
    "Browser/5.0 Ñandú",
    "",
    " ",
    None,
    *ROBOT_USER_AGENTS,
]
USERS = ["7", "7", "7", "8", "", None]
BAD_IDS = [
    None,
    "",
    "x1",
    " 1",
    "1 ",
    "1\n",
    1.5,
    2.0,
    True,
    [1],
    {"id": 1},
    "9" * 20,
    "-3",
    "+2",
    "007",
    2**63 - 1,
]
BAD_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2024-02-30T10:00:00.000-0400",
    "2024-03-05T25:00:00.000-0400",
    "2024-03-05 10:00:00",
]
OUTLIER_TIMESTAMPS = [
    "1970-01-01T00:00:00.000+0000",
    "1969-12-31T10:00:00.500-0400",
    "2031-01-01T00:00:00.000-0400",
]
DELAYS = [
    0,
    1,
    59,
    60.999,
    61,
    3600,
    86400,
    86400.999,
    86401,
    200_000,
    259_201,
    -1,
    -3600,
    -3600.001,
    -400_000,
]
FIRST_TIME = datetime(2024, 2, 28, tzinfo=LOCAL)
FIRST_RELEASE = datetime(2024, 2, 28, 17, tzinfo=UTC)


def write_messy_tables(output_dir, seed):
    rng = random.Random(seed)
    tables = {
        "ad_log": _generate_log(rng),
        "campaigns": _generate_campaigns(),
        "hourly_counts": _generate_facts(rng),
        "ingest_marks": _marks(),
        "legacy_hourly": _generate_legacy_rows(rng),
        "artifact_lines": _generate_artifact_lines(rng),
        "quality_audit": _generate_audit_rows(),
    }
    for name, rows in tables.items():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")


def _sample_with_noise(rng, default, *noise_values, share=0.1):
    return rng.choice(noise_values) if rng.random() < share else default


def _ids(rng):
    line_item_id = rng.choice([11, 11, 12, 21])
    campaign_id = _sample_with_noise(rng, line_item_id // 10, 3, 4, 5)
    return {
        "campaign_id": campaign_id,
        "line_item_id": line_item_id,
        "creative_id": rng.choice([99, 100, 101]),
    }


def _generate_payload_ids(rng):
    return {
        key: _sample_with_noise(rng, rng.choice([value, str(value)]), *BAD_IDS)
        for key, value in _ids(rng).items()
    }


def _generate_stored_ids(rng):
    return {
        key: _sample_with_noise(rng, value, None, share=0.07)
        for key, value in _ids(rng).items()
    }


def _maybe_corrupt_json(rng, value):
    text = json.dumps(value, indent=rng.choice([None, None, 1]), ensure_ascii=False)
    corrupted = [
        None,
        "",
        "null",
        "12",
        text[:-1],
        text[:-9],
        text + " x",
        text + "}",
        f"[{text}]",
        f"{text},{text}",
    ]
    return _sample_with_noise(rng, text, text.replace('"', "'"), *corrupted)


def _generate_event(rng, event_name, path, event_time, site, payload):
    timestamp = format_timestamp(
        event_time.astimezone(
            timezone(timedelta(hours=_sample_with_noise(rng, -4, 0, -3, 5.5)))
        )
    )
    return {
        "id": f"e{rng.randrange(1500)}",
        "ds": max(
            FIRST_TIME.date(),
            event_time.date() + timedelta(days=_sample_with_noise(rng, 0, 1, 3, 6, -2)),
        ),
        "site": site,
        "event": _sample_with_noise(
            rng, event_name, None, event_name.upper(), share=0.04
        ),
        "path": _sample_with_noise(
            rng,
            path,
            None,
            f"{path}/{rng.randrange(30)}",
            "/display/attribution/orders",
        ),
        "server_timestamp": _sample_with_noise(
            rng,
            timestamp,
            timestamp + "\n",
            *BAD_TIMESTAMPS,
            *OUTLIER_TIMESTAMPS,
            share=0.06,
        ),
        "user": _sample_with_noise(rng, {"user_id": rng.choice(USERS)}, None),
        "device": _sample_with_noise(
            rng, {"user_agent": rng.choice(USER_AGENTS)}, None, share=0.03
        ),
        "event_data": _maybe_corrupt_json(rng, payload),
    }


def _generate_log(rng):
    rows = []
    for _ in range(1500):
        day = rng.randrange(11)
        hour = rng.choice([0, 13, 23])
        minute = rng.choice([0, 59])
        event_time = FIRST_TIME + timedelta(days=day, hours=hour, minutes=minute)
        site = (
            "MEC" if event_time.day == 28 and rng.random() < 0.3 else rng.choice(SITES)
        )
        base_payload = {
            "print_id": _sample_with_noise(
                rng,
                f"p{rng.randrange(700)}",
                "hot",
                "hot",
                None,
                "",
                5,
                "5",
                "{guid}",
                {"a": 1},
                [1],
            ),
            "content_source": _sample_with_noise(
                rng, "DSP", "dsp", "OTHER", None, ["DSP"]
            ),
            "auction": [{"creative_id": 1, "valid": True}],
            **_generate_payload_ids(rng),
        }
        valid_flag = _sample_with_noise(
            rng, True, "true", False, "TRUE", 1, None, share=0.2
        )
        rows.append(
            _generate_event(
                rng,
                "display_prints",
                "/display/prints",
                event_time,
                site,
                base_payload | {"valid": valid_flag},
            )
        )
        if rng.random() < 0.1:
            rows.append(
                rows[-1]
                | {
                    "server_timestamp": format_timestamp(
                        event_time + timedelta(seconds=rng.choice([1, 3600]))
                    )
                }
            )
        for click_id in range(rng.choice([0, 0, 1, 1, 3])):
            click_time = event_time + timedelta(seconds=rng.choice(DELAYS))
            click_site = _sample_with_noise(rng, site, "MLB")
            payload = base_payload | {"click_id": click_id}
            rows.append(
                _generate_event(
                    rng,
                    "display_clicks",
                    "/display/clicks",
                    click_time,
                    click_site,
                    payload,
                )
            )
        if rng.random() < 0.4:
            touchpoints = [
                _sample_with_noise(
                    rng,
                    {"event_data": _generate_payload_ids(rng)},
                    None,
                    5,
                    {"event_data": "x"},
                )
                for _ in range(3)
            ]
            order_id = _sample_with_noise(
                rng,
                rng.choice([str, int])(rng.randrange(90)),
                None,
                "",
                "[x]",
                {"n": 1},
            )
            order = {
                "conversion": _sample_with_noise(
                    rng, {"order_id": order_id}, None, 7, json.dumps({"order_id": 1})
                ),
                "events": _sample_with_noise(
                    rng,
                    touchpoints[: rng.randrange(4)],
                    None,
                    "none",
                    {"event_data": _ids(rng)},
                ),
            }
            rows.append(
                _generate_event(
                    rng,
                    "display_attribution",
                    "/display/attribution/orders",
                    event_time,
                    site,
                    order,
                )
            )
    return rows


def _generate_campaigns():
    def encode_goal(strategy):
        return json.dumps(json.dumps({"note": "otoño", "strategy": strategy}))

    goals_by_campaign = {
        1: [encode_goal("awareness"), encode_goal("consideration"), None],
        2: [encode_goal("conversion"), encode_goal("Conversion")],
        3: [
            json.dumps({"strategy": "conversion"}),
            encode_goal("conversion")[:-3],
            encode_goal("conversion") + " x",
        ],
        6: [
            encode_goal({"kind": "conversion"}),
            json.dumps('{"strategy": "conversion"'),
        ],
        7: [" " + encode_goal(5)],
    }
    rows = [
        (campaign_id, "PROGRAMMATIC", goal)
        for campaign_id, goals in goals_by_campaign.items()
        for goal in goals
    ]
    rows += [
        (4, "programmatic", encode_goal("conversion")),
        (4, None, encode_goal("conversion")),
    ]
    return [dict(zip(("campaign_id", "campaign_type", "goal"), row)) for row in rows]


def _generate_facts(rng):
    days = [
        date(2024, 2, 8) + timedelta(days=offset)
        for offset in range(25)
        if offset not in (4, 5, 11)
    ]
    rows = []
    for _ in range(2500):
        n_prints = rng.choice([5, 60, 100, 250])
        n_clicks = rng.randrange(n_prints // 4)
        rows.append(
            {
                "ds": rng.choice(days),
                "hour": _sample_with_noise(
                    rng,
                    rng.choice(["00", "09", "13", "23"]),
                    None,
                    "24",
                    "7",
                    "-1",
                    "xx",
                ),
                "site": _sample_with_noise(rng, rng.choice(SITES), "MEC"),
                **_generate_stored_ids(rng),
                "sample_type": _sample_with_noise(rng, None, "a", "b"),
                "n_prints": _sample_with_noise(rng, n_prints, None, 0, -60),
                "n_clicks": _sample_with_noise(
                    rng, n_clicks, None, -1, 900, share=0.05
                ),
                "n_conversions": _sample_with_noise(
                    rng, n_clicks // 3, None, -1, 10**6, share=0.02
                ),
                "strategy": _sample_with_noise(
                    rng,
                    rng.choice(["awareness", None]),
                    "conversion",
                    "Conversion",
                    "",
                    share=0.03,
                ),
            }
        )
    return rows


def _marks():
    watermarks_by_site = {
        "MLA": [
            "2024-02-29T23",
            *["2024-03-01T09"] * 2,
            "2024-03-04T24",
            "2024-13-01T00",
            "2024-03-05",
            None,
        ],
        "MLB": ["2024-02-20T00", "2024-03-05T13", " 2024-03-08T00", "2024-03-08T00\n"],
        "MEC": ["2024-02-27T13"],
        "MLM": [None, "2024-02-30T10"],
        "MPE": ["2024-03-01T00"],
        "ZZZ": ["2024-02-10T00"],
    }
    return [
        {"site": site, "ds_hour": ds_hour}
        for site, watermarks in watermarks_by_site.items()
        for ds_hour in watermarks
    ]


def _generate_legacy_rows(rng):
    return [
        {
            "cday": FIRST_TIME.date() + timedelta(days=rng.randrange(10)),
            "chour": _sample_with_noise(rng, rng.choice([3, 4, 17]), None),
            "content_source": _sample_with_noise(rng, "DSP", "OTHER", None),
            **_generate_stored_ids(rng),
            "n_clicks": _sample_with_noise(rng, rng.randrange(2), None),
            "n_prints": _sample_with_noise(rng, rng.randrange(3), None),
        }
        for _ in range(500)
    ]


def _generate_artifact_lines(rng):
    def make_beta_params():
        return {
            name: _sample_with_noise(
                rng, rng.choice([2, 3.5]), None, 0, -1.0, None, 0, "2"
            )
            for name in ("alpha", "beta")
        }

    def make_line_item(line_item_id):
        creatives = [
            _sample_with_noise(
                rng,
                {"creative_id": rng.choice([99, 100, 101]), **make_beta_params()},
                None,
                {},
            )
            for _ in range(3)
        ]
        return {
            "line_item": _sample_with_noise(
                rng, line_item_id, None, None, str(line_item_id), line_item_id + 0.5
            ),
            "creatives": _sample_with_noise(rng, creatives, None, [], {}),
            "default": _sample_with_noise(rng, make_beta_params(), None, {}, []),
            "epsilon": _sample_with_noise(rng, 0.2, None, "NaN", share=0.05),
        }

    rows = []
    for _ in range(400):
        campaign_id = rng.choice([1, 2])
        release_index = rng.randrange(5)
        body = {
            "campaign_id": _sample_with_noise(rng, campaign_id, None),
            "note": "año",
            "line_items": _sample_with_noise(
                rng,
                [
                    make_line_item(10 * campaign_id + 1),
                    make_line_item(10 * campaign_id + 2),
                ],
                None,
                [],
                [None],
            ),
        }
        rows.append(
            {
                "artifact_name": rng.choice(
                    ["prod_ctr_beta_parameters", "test_ctr_beta_parameters"]
                ),
                "version": f"0.0.{97 + release_index}",
                "site": rng.choice(["MLA", "MLA", "MLB", "MEC", "ZZZ", "", "a/b=c"]),
                "published_at": FIRST_RELEASE
                + timedelta(minutes=[0, 30, 1440, 1440, 2880][release_index]),
                "body": _maybe_corrupt_json(rng, _sample_with_noise(rng, body, {})),
            }
        )
    return rows


def _generate_audit_rows():
    check_results = [
        ("type", True, "hour"),
        ("unique", False, "key"),
        (None, False, None),
        ("between", None, "alpha"),
    ]
    counts = {
        "evaluated_expectations": 4,
        "successful_expectations": 1,
        "unsuccessful_expectations": 3,
    }
    return [
        {
            "execution_date": date(2024, 2, 20 + run_index // 2),
            "process": "init_data",
            "success": run_index == 0,
            "success_statistics": counts | {"success_percent": 25.0},
            "expectations": [
                dict(zip(("type", "success", "args"), result))
                for result in check_results[:run_index]
            ],
            "site": "MLA",
        }
        for run_index in range(10)
    ]
