"""Generate a full set of input tables dominated by edge cases.

All data is synthetic, including the deliberately malformed JSON. It is skewed so that one team and one player
account for about a third of the rows. IDs need 64 bits, and nulls, ties, duplicates and edge-case strings are common.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from scorebook.sources.tables import TABLE_SCHEMAS
from tests.support import make_arrow_table

TEAMS = ["Owls"] * 5 + [
    "Larks",
    "Lark",
    "larks",
    "Élans",
    "Z",
    "",
    "𝒳 Club",
    "Ｘ Club",
    "Old Owls",
    "N" * 101,
]
PLAYERS = ["A Novel"] * 5 + [
    "B Ovél",
    "B Ovél ",
    "É d'Or",
    'C "Ace", Jr',
    "",
    "𝒳 Y",
    "D\\E\nF",
    "G H",
    "P" * 100,
]
VENUES = ["Oval"] * 4 + [
    "Oval, East",
    "Ovals",
    "Ovels",
    "St. X (North)",
    "...",
    "",
    "V" * 201,
]
DISMISSAL_KINDS = [
    "caught",
    "bowled",
    "run out",
    "stumped",
    "caught and bowled",
    "retired hurt",
    "retired out",
]
EXTRAS = ["wides", "noballs", "byes", "legbyes", "Wides", ""]
FIRST_ID = 2**40
START_TIME = datetime(2025, 3, 1, 23, 30, tzinfo=UTC)


class EdgeCaseGenerator(random.Random):
    def maybe(self, values: list, null_probability: float = 0.05):
        return None if self.random() < null_probability else self.choice(values)

    def match(self, match_id: int) -> dict:
        teams = [self.maybe(TEAMS), self.maybe(TEAMS)]
        year = self.choice([2019, 2021, 2022, 2023, 2025])
        return {
            "match_id": match_id,
            "season": self.maybe([str(year)] * 9 + ["2020/21"]),
            "match_date": self.maybe([date(year, 3, day) for day in (1, 2)]),
            "team1": teams[0],
            "team2": teams[1],
            "toss_winner": self.maybe(teams),
            "toss_decision": self.maybe(["bat", "field", "Bat"]),
            "winner": self.maybe(teams * 4 + ["Z", "Nobody"]),
            "result_type": self.maybe(
                ["runs", "wickets"] * 4 + ["tie", "no result", "normal"]
            ),
            "result_margin": self.maybe([0, 1, 1, 3, 4, 10]),
            "player_of_match": self.maybe(PLAYERS),
            "venue": self.maybe(VENUES, 0.15),
            "city": self.maybe(["Ely"], 0.3),
            "match_no": self.maybe([1, 2]),
            "stage": self.maybe(["Final", "Final", "final", ""], 0.6),
        }

    def ball(self, match_id: int, inning: int, over_no: int | None, ball: int) -> dict:
        is_wicket = self.random() < 0.25
        return {
            "match_id": match_id,
            "inning": inning,
            "batting_team": self.maybe(TEAMS[:-1]),
            "bowling_team": self.maybe(TEAMS[:7]),
            "over_no": over_no,
            "ball": ball,
            **{
                role: self.maybe(PLAYERS)
                for role in ("batter", "bowler", "non_striker")
            },
            "batsman_runs": self.maybe([0, 0, 1, 4, 6, 6, 50]),
            "extra_runs": self.maybe([0, 0, 1, 5]),
            "total_runs": self.maybe([0, 1, 1, 4, -1]),
            "is_wicket": int(is_wicket),
            "dismissal_kind": self.maybe(DISMISSAL_KINDS, 0.1 if is_wicket else 0.95),
            "player_dismissed": self.maybe(PLAYERS, 0.1 if is_wicket else 0.95),
            "fielder": self.maybe(
                ["G H", "G H, G H, , B Ovél ", "", "F" * 101],
                0.2 if is_wicket else 0.98,
            ),
            "extra_type": self.maybe(EXTRAS, 0.75),
        }

    def flat_tables(self) -> tuple[list[dict], list[dict]]:
        matches = [self.match(FIRST_ID + 3 * i) for i in range(120)]
        balls = []
        for match_id in [match["match_id"] for match in matches[5:]] + [-7, 2**62]:
            for inning in self.choice([(1, 2), (1, 2), (1, 2, 3), (1,), (2,)]):
                for over_no in self.sample([0, 5, 5, 6, 9, 14, 15, 19, 20, None], 5):
                    balls += [
                        self.ball(match_id, inning, over_no, ball)
                        for ball in range(1, self.randint(2, 8))
                    ]
        for i, original in enumerate(matches[10:20] * 2):
            id_override = {"match_id": i + 1000}
            matches.append(
                original
                | id_override
                | {"team1": original["team2"], "team2": original["team1"]}
            )
            balls += [
                ball | id_override
                for ball in balls
                if ball["match_id"] == original["match_id"]
            ][i % 3 // 2 :]
        maiden_overrides = {"bowler": "G H", "batsman_runs": None, "extra_type": "byes"}
        balls += [
            self.ball(FIRST_ID, 1, over_no, ball) | maiden_overrides
            for over_no in (3, None)
            for ball in range(1, 7)
        ]
        balls = [{"delivery_id": 2**33 + 5 * i, **ball} for i, ball in enumerate(balls)]
        self.shuffle(balls)
        return matches, balls

    def feed(self) -> list[dict]:
        messages = []
        for message_id in range(900):
            innings_key = self.choice(
                [FIRST_ID + 3 * i for i in (0, 6, 6, 6, 7, 8)] + [5]
            ), self.randint(1, 3)
            bowled_at = START_TIME + timedelta(
                seconds=self.randrange(200) * 300, microseconds=self.choice([0, 0, 1])
            )
            delay = timedelta(seconds=self.choice([0, 600, 600.5, 3600, 90000]))
            timestamps = {
                "bowled_at": self.maybe([bowled_at]),
                "sent_at": bowled_at + delay,
            }
            ball = self.ball(*innings_key, self.choice([0, 5, 19]), self.randint(1, 4))
            messages.append(
                {
                    "message_id": 2**35 + message_id,
                    "revision": self.choice([0, 0, 1, 2]),
                    **ball,
                    **timestamps,
                }
            )
        return messages + self.choices(messages, k=90)

    def spoil(self, value, corruption_rate: float):
        """Recursively corrupt a value, randomly dropping keys and substituting nulls, empty values or other types."""
        if self.random() < corruption_rate:
            return self.choice(
                [None, None, None, "", [], {}, "four", 7, 2.5, True, 2**31, [None]]
            )
        if isinstance(value, dict):
            return {
                key: self.spoil(item, corruption_rate)
                for key, item in value.items()
                if self.random() >= 3 * corruption_rate
            }
        return (
            [self.spoil(item, corruption_rate) for item in value]
            if isinstance(value, list)
            else value
        )

    def nested_ball(self) -> dict:
        ball = {
            role: self.choice(PLAYERS) for role in ("batter", "bowler", "non_striker")
        }
        ball["runs"] = {
            "batter": self.choice([0, 4, 6]),
            "extras": self.choice([0, 1]),
            "total": self.choice([0, 1, 6]),
        }
        if self.random() < 0.4:
            ball["extras"] = {
                extra_type: self.choice([1, 2, "3", "x", -1, 1.5])
                for extra_type in self.sample(EXTRAS[:5], 2)
            }
        if self.random() < 0.3:
            fielders = [
                {"name": self.choice(["Y", "Z", "", "L" * 50])}
                for _ in range(self.randint(0, 2))
            ]
            ball["wickets"] = [
                {"kind": kind, "player_out": "G H", "fielders": fielders}
                for kind in self.sample(DISMISSAL_KINDS, 2)
            ]
        return ball

    def document(self) -> str:
        teams = [self.choice(TEAMS[3:] + ["Long Ago"]) for _ in range(2)]
        outcome = self.choice(
            [
                {"by": {"runs": 0, "wickets": 2}},
                {"by": {"wickets": 1}},
                {"result": "tie"},
                {},
            ]
        )
        info = {
            "dates": self.choice(
                [["2020-02-29", "never"]] * 6
                + [["2021-07-01"]] * 6
                + [[], [""], ["2021-02-29"], ["2021-7-1"]]
            ),
            "season": self.choice([2020, "2020", "2019/20"]),
            "teams": teams,
            "toss": {"winner": self.choice(teams), "decision": "bat"},
            "outcome": outcome | {"winner": self.choice(teams)},
            "player_of_match": self.sample(PLAYERS, self.randint(0, 2)),
            "venue": self.choice(VENUES[:-1] * 3 + VENUES[-1:]),
            "city": self.maybe(["Ely", ""], 0.4),
            "event": {
                "match_number": self.choice(
                    [7, "007", "Q1", 7.5, -3, "-3", " 7", 2**31]
                ),
                "stage": "Final",
            },
            "players": {team: ["G H"] for team in teams},
        }
        innings = [
            {
                "team": self.choice(teams * 5 + TEAMS[-3:]),
                "overs": [
                    {
                        "over": self.choice([0, 0, 19]),
                        "deliveries": [
                            self.nested_ball() for _ in range(self.randint(0, 3))
                        ],
                    }
                    for _ in range(self.randint(0, 3))
                ],
            }
            for _ in range(self.randint(0, 3))
        ]
        payload = self.spoil(
            {"info": info, "innings": innings, "match_id": 1},
            self.choice([0, 0.01, 0.03]),
        )
        return json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )

    def text(self) -> str:
        doc = self.document()
        return self.choice(
            [doc] * 30
            + [
                "{}",
                " {}\n",
                "",
                "null",
                f"[{doc}]",
                doc[:-1],
                f"{doc} ok",
                doc * 2,
                "<html>",
            ]
        )

    def files(self, raw_matches: list[dict]) -> list[dict]:
        files = {}
        for _ in range(160):
            existing_match = self.choice(raw_matches[:40])
            match_id = self.choice([existing_match["match_id"], self.randrange(30)])
            name_template = self.choice(
                ["{}.json"] * 12
                + [
                    "00{}.json",
                    "0{}.json",
                    "{}.JSON",
                    "{} (1).json",
                    "_{}.json",
                    "{:019}.json",
                ]
            )
            landed_at = START_TIME + timedelta(hours=self.randrange(99))
            doc = self.choice([self.text(), self.text(), existing_match["doc"]])
            files[self.choice([1, 2, 2, 5]), name_template.format(match_id)] = {
                "landed_at": landed_at,
                "doc": doc,
            }
        files[9, "readme.txt"] = {
            "landed_at": START_TIME,
            "doc": "A drop without match files.",
        }
        return [
            {"drop_no": drop_no, "file_name": name, **fields}
            for (drop_no, name), fields in files.items()
        ]


def write_tables(output_dir: Path, seed: int = 1) -> None:
    generator = EdgeCaseGenerator(seed)
    matches, deliveries = generator.flat_tables()
    raw_matches = [
        {"match_id": FIRST_ID + 2 * i, "doc": generator.text()} for i in range(200)
    ]
    team_aliases = {
        "Old Owls": "Lark",
        "Lark": "Larks",
        "Long Ago": "M" * 101,
        "N" * 101: "Short",
        "Z": "Z",
        "": "Blank",
    }
    team_aliases |= {"in": "on", "on": "off", "off": "on", "to Z": "Z"} | {
        f"c{step}": f"c{step + 1}" for step in range(11)
    }
    city_rules = [
        (3, "Oval", "Ely"),
        (1, "Ovals", "Rye"),
        (2, "t. X (", "Wye"),
        (4, "Oval", "Looe"),
    ]
    removal_ids = [FIRST_ID, FIRST_ID + 18, FIRST_ID + 18, -7, 404, None]
    tables = {
        "cricket_matches": matches,
        "deliveries": deliveries,
        "ball_feed": generator.feed(),
        "raw_matches": raw_matches,
        "match_files": generator.files(raw_matches),
        "team_aliases": [
            {"old_name": old, "new_name": new} for old, new in team_aliases.items()
        ],
        "city_rules": [
            dict(zip(("rule_no", "venue_text", "city"), rule)) for rule in city_rules
        ],
        "match_removals": [
            {"match_id": match_id, "requested_at": START_TIME}
            for match_id in removal_ids
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
