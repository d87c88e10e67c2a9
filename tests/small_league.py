"""A synthetic league dataset of twelve shots, small enough to compute expected results by hand.

Player 1 changes team in 2015, player 5 attempts only two-pointers and player 6 has no shots.
"""

import json
from datetime import datetime
from pathlib import Path

from tests.support import THREE, TWO, make_shot, shot_csv, write_lake

SHOT_FIELDS = (
    "season",
    "loc_x",
    "loc_y",
    "shot_made_flag",
    "player_id",
    "team_id",
    "shot_type",
)
SHOTS = [
    (2014, -230, 10, 1, 1, 100, THREE),
    (2014, -229, 11, 0, 1, 100, THREE),
    (2014, 0, 260, 1, 2, 100, THREE),
    (2014, 0, 0, 1, 5, 200, TWO),
    (2014, 250, 417, 0, 3, 200, THREE),
    (2015, -230, 10, 1, 1, 100, THREE),
    (2015, 230, 10, 1, 1, 200, THREE),
    (2015, 0, 418, 0, 1, 200, THREE),
    (2015, 0, 260, 0, 2, 100, THREE),
    (2015, 1, 261, 1, 2, 100, THREE),
    (2015, -250, -52, 0, 4, 200, THREE),
    (2015, 0, 0, 0, 5, 200, TWO),
]
CONTESTED = {
    ("player", 2014): {1: 1, 2: 3, 5: 4},
    ("player", 2015): {1: 3, 2: 1, 4: 0},
    ("team", 2014): {100: 2, 200: None},
    ("team", 2015): {100: 2, 200: 4},
}
PLAYERS = {
    1: "Ann Zed",
    2: "Bo de Luca",
    3: "Cy Ábel",
    4: "Sean O'Neil",
    5: "Ed Twos",
    6: "Flo Bench",
}
TEAMS = {100: "Alpha Hawks", 200: "Beta Seals"}


def write_league_tables(folder: Path) -> str:
    """Write the league as input tables and return the data directory."""
    feeds = {"hustle_player": [], "hustle_team": []}
    for (feed, season), counts in CONTESTED.items():
        metadata = {"season": season, "fetched_at": datetime(season + 1, 4, 15)}
        feeds[f"hustle_{feed}"] += [
            {f"{feed}_id": key, "contested_shots_3pt": n, **metadata}
            for key, n in counts.items()
        ]
    return write_lake(
        folder,
        shot_detail=[
            make_shot(event_id, **dict(zip(SHOT_FIELDS, values)))
            for event_id, values in enumerate(SHOTS)
        ],
        players=[
            (player_id, name, *name.split(" ", 1))
            for player_id, name in PLAYERS.items()
        ],
        teams=TEAMS.items(),
        **feeds,
    )


def write_league_files(folder: Path) -> str:
    """Write the league as raw CSV and JSON files and return their directory."""
    player_lines = "".join(
        f"{player_id},{name},{name.split(' ', 1)[1]}\n"
        for player_id, name in PLAYERS.items()
    )
    file_contents = {
        "players.csv": f"id,full_name,last_name\n{player_lines}",
        "teams.csv": "full_name,id\n"
        + "".join(f"{name},{team_id}\n" for team_id, name in TEAMS.items()),
    }
    for (feed, season), counts in CONTESTED.items():
        result_set = {
            "headers": [f"{feed.upper()}_ID", "CONTESTED_SHOTS_3PT"],
            "rowSet": list(counts.items()),
        }
        file_contents[f"{feed}_{season}-{season - 1999}.json"] = json.dumps(
            {"resultSets": [result_set]}
        )
        records = (
            "1,1,{},{},{},1,{},{},{}".format(*values)
            for year, *values in SHOTS
            if year == season
        )
        file_contents[f"shotdetail_{season}.csv"] = shot_csv(*records)
    folder.mkdir(exist_ok=True)
    for name, text in file_contents.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)
