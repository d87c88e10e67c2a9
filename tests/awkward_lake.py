"""A small data lake of edge cases: ties, ID collisions, extreme values and corrupt files.

All names, URLs and malformed payloads are synthetic.
"""

import json
import lzma
import random
from datetime import date, datetime, time, timedelta

from tests.support import (
    SHOT_HEADER,
    THREE,
    TWO,
    make_archive,
    make_shot,
    shot_csv,
    make_tar,
)

SHARED_ID = 100
WIDE_TEAM_ID = 2**53 + 1
INT_MAX = 2**31 - 1

PLAYERS = [
    (1, "Ann Zed", "Ann", "Zed", True),
    (2, "Bo de Luca", "Bo", "de Luca", False),
    (3, "Cy Ábel", "Cy", "Ábel", None),
    (4, "Sean O'Neil", "Sean", "O'Neil", True),
    (5, "Ed Twos", "Ed", "Twos", True),
    (6, "Flo Bench", "Flo", "Bench", False),
    (7, 'Gil "Ace" Roe, Jr. ', "", "Roe, Jr. ", True),
    (8, None, None, None, None),
    (9, "Cy A\u0301bel", " Cy", "A\u0301bel", True),
    (10, "Юрий 100%_\\ Шум\r\n🏀 the longest name of all", "Юрий", "", True),
    (SHARED_ID, "Hal Hawks", "Hal", "zed", True),
]
TEAMS = [
    (SHARED_ID, "Alpha Hawks", "ALP", "Hawks", "Alpha", None, 1950),
    (200, "Égret, Upper Seals", "ALP", "Seals", "Égret, Upper", "", None),
    (WIDE_TEAM_ID, "beta Moths", None, None, None, "North", 2001),
    (400, "Zulu Idlers", "ZUL", "Idlers", "Zulu", "South", 1999),
]
SHOT_LOCATIONS = [
    *[(0, 0)] * 4,
    *[
        (-230, 10),
        (-229, 11),
        (230, 10),
        (0, 260),
        (1, 261),
        (8, 260),
        (4, 267),
        (0, 40),
        (80, 138),
    ],
    *[
        (218, 88),
        (218, 89),
        (0, 237),
        (0, 238),
        (-250, -52),
        (-250, -45),
        (-250, -59),
        (250, 417),
    ],
    *[
        (0, 418),
        (0, 889),
        (251, 0),
        (-9999, -9999),
        (INT_MAX, 0),
        (-INT_MAX - 1, -INT_MAX - 1),
    ],
]
SEASONS = [2014, 2015, 2016, 2018, 2022, 2023, 2024]

SHOT_CSV_BODIES = [
    shot_csv(
        f"1,1,-12.7,5.0,1,1,1,100,{THREE}",
        f"1,1,7,8,0,1,2,200,{THREE}",
        f"900,1,0,0,1,1,3,100,{TWO}",
    ),
    shot_csv(
        f"1,2,n/a,5,1,1,1,100,{THREE}",
        "1,3,1,2",
        f"1,4,1.,2,1,1,1,100,{THREE}",
        f"1,5,+1,2,1,1,1,100,{TWO}",
    ),
    shot_csv(
        f"x,6,-0.9,007,1,1,1,{WIDE_TEAM_ID}.9,{THREE} ",
        f"1,7,{INT_MAX + 1},0,1,1,1,100,",
        ",,1,1,1,1,1,1,",
    ),
    shot_csv(
        f'901,1,"3","4",1,1,1,100,"{THREE}",extra',
        '901,2,3,4,1,1,1,100,"a ""b"", c\r\n\nd"',
        " ",
        '""',
    ),
    shot_csv(
        '901,3," 3",4,1,1,1,100,x',
        '901,4,"3\n",4,1,1,1,1,x',
        "901,5,3,4,0,1,1,1,6'9\" é",
        "901,6,1,1,1,1,1,1",
    ),
    f'\r\n"SHOT_TYPE",NOTE,{SHOT_HEADER}\r\n\r\n{THREE},"x,\r\ny",902,1,5,6,1,1,100,100,ignored\r\n'
    f"{THREE},,902,2,5,6,0,1,2,100",
    shot_csv("903,1,1,1,1,1,1,100,x").replace("SHOT_TYPE", "shot_type"),
    shot_csv(),
    "\n\r\n",
    "",
    None,
]
EVENTS_CSV = 'DESCRIPTION,EVENT_NO,GAME_ID\r\n" a, ""b""\n",1,7\r\n,1.0,x\n\nshort\nbig,2147483648,-9223372036854775808'


def tables() -> dict[str, list]:
    rng = random.Random(7)
    manifest_lines, archives = _make_archives()
    return {
        "shot_detail": _shots(rng),
        "hustle_player": _make_hustle_feed(
            rng, "player_id", [1, 2, 3, 4, 5, 7, 8, 10, 77, SHARED_ID, 200, None], 8
        ),
        "hustle_team": _make_hustle_feed(
            rng, "team_id", [SHARED_ID, 200, WIDE_TEAM_ID, 400, 999, 6, None], 30
        ),
        "players": PLAYERS,
        "teams": TEAMS,
        "manifest_lines": manifest_lines,
        "season_archives": archives,
        "hustle_responses": _make_responses(),
        "season_files": _files(),
        "page_searches": _make_searches(rng),
        "page_selections": _make_picks(),
    }


def _shots(rng: random.Random) -> list[dict]:
    rows = []
    for game in range(1, 50):
        season = SEASONS[game % len(SEASONS)]
        day = date(season, 12, 26) + timedelta(days=rng.randrange(9))
        teams = rng.sample(
            [SHARED_ID, 200, WIDE_TEAM_ID, 999], rng.choice([1, 2, 2, 2, 3])
        )
        for event in range(1, 25):
            player = rng.choice(
                [1, 1, 1, 1, 2, 3, 4, 5, 7, 8, 9, 10, 77, SHARED_ID, 200]
            )
            x, y = rng.choice(SHOT_LOCATIONS)
            row = make_shot(
                event,
                game_id=game,
                season=season,
                game_date=day,
                player_id=player,
                loc_x=x,
                loc_y=y,
            )
            row["team_id"] = rng.choice(teams)
            row["shot_type"] = (
                TWO
                if player == 5
                else rng.choice([*[THREE] * 9, TWO, f"{THREE} ", "", ' "a",\n'])
            )
            row["shot_attempted_flag"] = int(player != 4 and rng.random() > 0.05)
            row["shot_made_flag"] = int(
                season != 2018 and player != 4 and (player == 9 or rng.random() < 0.4)
            )
            row["landed_at"] = datetime.combine(
                day + timedelta(rng.choice([1, 1, 7, 8, 400])), time(event - 1)
            )
            rows.append(row)
    nullable_cols = [
        "player_id",
        "team_id",
        "loc_x",
        "loc_y",
        "shot_made_flag",
        "shot_attempted_flag",
        "shot_type",
    ]
    for row in rng.sample(rows, 60):
        row[rng.choice([*nullable_cols, "action_type"])] = None
    for row in rng.sample(rows, 150):
        updates = [
            {},
            {"loc_x": 9},
            {"shot_type": TWO},
            {"player_id": 2},
            {rng.choice(nullable_cols): None},
        ]
        update = rng.choice(updates)
        rows.append(
            {
                **row,
                **update,
                "landed_at": row["landed_at"] + timedelta(days=rng.choice([0, 3])),
            }
        )
    rng.shuffle(rows)
    return rows + [make_shot(30)] * 40


def _make_hustle_feed(
    rng: random.Random, id_column: str, ids: list, upper_bound: int
) -> list[dict]:
    return [
        {
            "team_id": rng.choice([SHARED_ID, 200, 555, None]),
            id_column: entity_id,
            "season": season,
            "contested_shots_3pt": rng.choice([None, 0, *range(upper_bound)]),
            "fetched_at": datetime(season + 1, 4, rng.choice([1, 2])),
        }
        for entity_id in ids
        for season in [*SEASONS[1:], 1999]
        for _ in range(rng.choice([0, 1, 1, 2, 3]))
    ]


def _make_archives() -> tuple[list, list]:
    tar_bytes = make_tar({"shotdetail_2016.csv": SHOT_CSV_BODIES[0] * 9})
    bodies = {
        f"shotdetail_{2014 + i}": body or "" for i, body in enumerate(SHOT_CSV_BODIES)
    }
    downloads = [(1, name, {f"{name}.csv": body}) for name, body in bodies.items()]
    downloads += [
        (2, "shotdetail_2014", {"shotdetail_2014.csv": SHOT_CSV_BODIES[3]}),
        (
            2,
            "shotdetail_2014",
            {
                "._shotdetail_2014.csv": "x",
                "shotdetail_2014.csv": SHOT_CSV_BODIES[0],
                "../up.txt": "x",
            },
        ),
        (2, "shotdetail_2015", {"export/shotdetail_2015.csv": SHOT_CSV_BODIES[0]}),
        (2, "shotdetail_2016", lzma.compress(tar_bytes)[:-4]),
        (3, "shotdetail_2016", lzma.compress(tar_bytes[:900])),
        (4, "shotdetail_2016", tar_bytes),
        (2, "shotdetail_2017", b"<html>Not found</html>"),
        (2, "shotdetail_2018", None),
        (2, "shotdetail_2019", b""),
        (2, "SHOTDETAIL_2020", {"SHOTDETAIL_2020.csv": SHOT_CSV_BODIES[0]}),
        (2, "shotdetail_2021 ", {"shotdetail_2021.csv": SHOT_CSV_BODIES[0]}),
        (
            2,
            "wnba_shotdetail_po_2020",
            {"wnba_shotdetail_po_2020.csv": SHOT_CSV_BODIES[0]},
        ),
        (3, "pbpstats_po_1996", {"pbpstats_po_1996.csv": EVENTS_CSV}),
        (3, "nbastatsv3_2024", {"nbastatsv3_2024.csv": "GAME_ID\n5\n"}),
        (3, "datanba_2000", b"<html>Busy</html>"),
        (3, "cdnnba_1995", {"cdnnba_1995.csv": EVENTS_CSV}),
    ]
    urls = [f"https://files.example/{i}?raw=true&rev=2" for i in range(len(downloads))]
    lines = [
        (source, f"{name}={url}") for (source, name, _), url in zip(downloads, urls)
    ]
    lines += [
        (3, f"shotdetail_2014={urls[0]}"),
        (3, "shotdetail_2022=https://files.example/gone"),
    ]
    lines += [
        (5, text)
        for text in (
            None,
            "",
            " \t\r\n",
            "\u00a0",
            "no separator",
            "=",
            "=x",
            "shotdetail_2023=",
        )
    ]
    payloads = [
        make_archive(payload) if isinstance(payload, dict) else payload
        for _, _, payload in downloads
    ]
    return (
        [(source, i + 1, text) for i, (source, text) in enumerate(lines)]
        + [(6, 1, None)],
        [(url, datetime(2025, 2, 11), payload) for url, payload in zip(urls, payloads)],
    )


def _make_responses() -> list[tuple]:
    def make_body(headers: list, rows, *extra_result_sets: dict) -> str:
        return json.dumps(
            {"resultSets": [{"headers": headers, "rowSet": rows}, *extra_result_sets]}
        )

    player_cols = ["PLAYER_ID", "CONTESTED_SHOTS_3PT"]
    team_cols = ["CONTESTED_SHOTS_3PT", None, "TEAM_ID"]
    edge_rows = [
        [1, 1],
        [1, 1],
        [2, 2],
        [2, 0],
        [None, 1],
        ["3", 1.0],
        [2**63, True],
        [4],
        [],
        None,
        5,
        [[1], {}],
    ]
    responses = [
        (1, "player", "2014-15", 1, make_body(player_cols, [[1, 0]])),
        (
            1,
            "player",
            "2014-15",
            1,
            make_body(
                player_cols, edge_rows, {"headers": player_cols, "rowSet": [[9, 9]]}
            ),
        ),
        (1, "player", "2014-15", 0, make_body(player_cols, [[1, 5]])),
        (1, "player", "2014-15", 2, make_body(player_cols, [[1, 6]])[:-1]),
        (1, "player", "2014-15", 2, make_body(player_cols, [[1, 7]]) + " trailing"),
        (1, "player", "2014-15", 2, make_body(player_cols, "[[1, 8]]")),
        (1, "player", "2014-15", 2, make_body(team_cols, [[1, 1, 1]])),
        (
            1,
            "player",
            "2014-15",
            2,
            make_body(
                player_cols[:1], [[1]], {"headers": player_cols, "rowSet": [[9, 9]]}
            ),
        ),
        (
            1,
            "team",
            "2014-15",
            0,
            make_body(team_cols, [[1, "x", 100], [0, "y", 200], [0, "z", 1]]),
        ),
        (1, "player", "2019-20", 0, make_body(player_cols, [[100, 1]])),
        (1, "team", "2019-20", 0, make_body(team_cols, [[2, "x", 100]])),
        (2, "team", "2014-15", 0, make_body(team_cols, [[1, "x", 100]])),
        (2, "team", "2014-15", 1, make_body(team_cols, [])),
        (3, "team", "2014-15", 0, f" {make_body(team_cols, [[0, 'x', 100]])}\n"),
        *(
            (4, "team", "2015-16", 0, body)
            for body in (None, "", "[]", "null", '{"message": "Too many requests"}')
        ),
        *(
            (4, "team", label, 0, make_body(team_cols, [[1, "x", 1]]))
            for label in ("2015-2016", "2015-17", "2025-26", "")
        ),
        (4, "Team", "2015-16", 0, make_body(team_cols, [[1, "x", 1]])),
    ]
    return [
        (i, source, feed, label, datetime(2025, 2, 11, hour), body)
        for i, (source, feed, label, hour, body) in enumerate(responses)
    ]


def _files() -> list[tuple]:
    files = [
        (1, f"shotdetail_{2014 + i}.csv", 5, body)
        for i, body in enumerate(SHOT_CSV_BODIES)
    ]
    files += [
        (2, "shotdetail_2015.csv", 5 + i % 2, body)
        for i, body in enumerate(SHOT_CSV_BODIES)
    ]
    files += [
        (3, f"shotdetail_{season}.csv", 1, SHOT_CSV_BODIES[0])
        for season in range(2013, 2025)
    ]
    names = [
        "shotdetail_2015.csv.bak",
        "shotdetail_po_2015.csv",
        "shotdetail_2015.csv\n",
        "shotdetail_٢٠١٥.csv",
    ]
    files += [(4, name, 9, SHOT_CSV_BODIES[0]) for name in names]
    return [
        (i, delivery, name, datetime(2025, 6, day), body)
        for i, (delivery, name, day, body) in enumerate(files)
    ]


def _make_searches(rng: random.Random) -> list[tuple]:
    queries = ["SEA", "sea", "a", "%", "_", ".*", "\\", "abel", "ÁBEL", "zed ", "jr. "]
    queries += [" ", "\t", "\u2003", "", None, "20"]
    queries += [
        "season 2016",
        "шум\r\n🏀",
        "🏀 THE LONGEST NAME OF ALL",
        "the longest name of al!",
        "hawks",
        "x" * 300,
    ]
    # Sessions cross the boundaries of an hour that some time zones skip for daylight saving time.
    rows = []
    for session in range(6):
        timestamp = datetime(2025, 3, 9, 1 + session % 2, 59, 57)
        for _ in range(30):
            timestamp += timedelta(
                microseconds=rng.choice(
                    [0, 1, 150_000, 299_999, 299_999, 300_000, 900_000]
                )
            )
            rows.append((session, timestamp, queries[len(rows) % len(queries)]))
    rng.shuffle(rows)
    return [(search_id, *row) for search_id, row in enumerate(rows)]


def _make_picks() -> list[tuple]:
    tokens = [
        None,
        "",
        "1",
        "01",
        " 1",
        "1.0",
        "+1",
        "5",
        "6",
        "8",
        "9",
        "77",
        "999",
        "100",
        "200",
        "400",
        "9" * 40,
    ]
    tokens += [
        str(WIDE_TEAM_ID),
        "year-2015",
        "year-002015",
        "year-2014",
        "year-1990",
        "year-",
        "year-x",
        "Year-2015",
    ]
    tokens += ["year-2015\n", "year-1234567890", "year-0", "2015"]
    return [(i, datetime(2025, 3, 1), token) for i, token in enumerate(tokens * 2)]
