"""Small synthetic input tables that cover edge cases and malformed values.

Values are drawn from short lists to force key collisions, and every nullable column contains some nulls.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from scorebook.functions.cricket import BOWLER_WICKET_TYPES
from scorebook.schemas import inputs

TEAMS = ["Anvils", "Bees", "anvils", "Éclairs", "NA", ""]
PLAYER_NAMES = [
    "A One",
    "B Two",
    "C Three",
    "a one",
    "A One ",
    'D "Dot" [c]',
    "E,Five",
    "Ｆ",
    "😀",
    "",
    "None",
]
OFFICIALS = ["U One", "U Two", "U One,U Two", "u one", " ", "", "NA", "U Two,,NA"]
VENUES = ["Park", "Park, North", " Park ", "P.ark", "Parks", "Old Park", " Old Park"]
VENUES += ["Oval\t", "Öval", "", ",", "[Oval]"]
CITIES = ["Hull", "Hull ", "Old Hull", "York", 'Y"ork,\n', ""]
SEASONS = ["2007/08", "2009", "2009/10", "2021", "999", "summer", ""]
EVENTS = ["Cup", "League"]
EXTRAS = ["wides", "noballs", "byes", "legbyes", "penalty", "Wides"]
WICKET_KINDS = [*BOWLER_WICKET_TYPES, "run out", "retired hurt", "Caught", "x" * 300]
DATES = [
    "2009-04-18",
    "2009-04-19T19:30:00",
    "2021-02-28",
    "2021-02-29",
    "2021-2-3",
    "2021-02-28x",
    "soon",
    "",
]
RULE_KINDS = [
    "venue_alias",
    "city_alias",
    "city_at_venue",
    "city_of_venue",
    "Venue_Alias",
]
TEXTS = ["plain", " padded ", "", "NA", "null", "\\N", '"', 'say "hi", then go']
TEXTS += ["a\\", "two\nlines", "cr\r\nlf", "#x", "ü😀"]
RESULTS = ["tie", "no result", "Tie ", "draw"]
NUMBERS = [
    "0",
    " 8000 ",
    "007",
    "-5",
    "+5",
    "1.5",
    "12,500",
    "9" * 19,
    "٣",
    "5\n",
    "\t5",
    "",
    " ",
]
COORDINATES = [
    "51.5",
    "-0.0000005",
    " 3 ",
    "9999.9999994",
    "9999.9999995",
    "12345.6",
    ".5",
    "5.",
    "1e3",
    "+1",
    "N",
    "",
]


class _RandomDataGenerator(Random):
    def pick(self, values, null=0.1):
        return None if self.random() < null else self.choice(values)

    def some(self, factory, max_size, null=0.07):
        return (
            None
            if self.random() < null
            else [factory() for _ in range(self.randint(0, max_size))]
        )

    def record(self, null=0.05, **fields):
        return None if self.random() < null else fields

    def moment(self):
        year_start = datetime(self.choice([2009, 2015, 2016, 2021]), 1, 1)
        return year_start + timedelta(days=self.choice([0, 0.5, 3, 200.00001]))

    def lineage(self, file_name):
        source_location = {
            "stg_file_name": file_name,
            "stg_file_row_number": self.randint(1, 2),
        }
        return source_location | {
            "stg_file_hashkey": file_name,
            "stg_modified_ts": self.moment(),
        }

    def wicket(self):
        fielders = self.some(lambda: self.record(name=self.pick(PLAYER_NAMES)), 2)
        return self.record(
            player_out=self.pick(PLAYER_NAMES[:4]),
            kind=self.pick(WICKET_KINDS),
            fielders=fielders,
        )

    def ball(self):
        runs = {
            name: self.pick([0, 0, 1, 4, 6], 0.05)
            for name in ("batter", "extras", "total")
        }
        extras = {
            kind: self.pick([1, 4]) for kind in self.sample(EXTRAS, self.randint(0, 2))
        }
        roles = {
            role: self.pick(PLAYER_NAMES[:6], 0.03)
            for role in ("batter", "bowler", "non_striker")
        }
        wickets = self.some(self.wicket, 2, 0.6)
        return self.record(
            **roles,
            runs=self.record(**runs),
            extras=self.pick([extras], 0.6),
            wickets=wickets,
        )

    def over(self):
        return self.record(
            over=self.pick([0, 1, 7]), deliveries=self.some(self.ball, 5)
        )

    def info(self):
        def pick_officials(typical_count):
            return (
                self.sample(OFFICIALS, typical_count)
                if self.random() < 0.7
                else self.some(lambda: self.pick(PLAYER_NAMES), 3)
            )

        squads = {
            team: self.some(lambda: self.pick(PLAYER_NAMES[:6]), 5)
            for team in self.sample(TEAMS, self.randint(0, 2))
        }
        return {
            "match_type": self.pick(["T20", "ODM"]),
            "season": self.pick(SEASONS),
            "overs": self.pick([20, 50]),
            "city": self.pick(CITIES),
            "venue": self.pick(VENUES),
            "dates": (
                [self.choice(DATES[:3])]
                if self.random() < 0.6
                else self.some(lambda: self.pick(DATES), 2)
            ),
            "teams": (
                self.sample(TEAMS, 2)
                if self.random() < 0.7
                else self.some(lambda: self.pick(TEAMS), 3)
            ),
            "event": self.record(
                name=self.pick(EVENTS), match_number=self.pick([9, 10, 1000], 0.5)
            ),
            "officials": self.record(
                match_referees=pick_officials(1),
                tv_umpires=pick_officials(1),
                umpires=pick_officials(2),
            ),
            "outcome": self.record(
                winner=self.pick(TEAMS, 0.4), result=self.pick(RESULTS)
            ),
            "toss": self.record(
                winner=self.pick(TEAMS),
                decision=self.pick(["bat", "FIELD", "field  first-up", ""]),
            ),
            "players": self.pick([squads]),
        }

    def document(self):
        meta = {
            "data_version": self.pick(["1.0"]),
            "created": self.pick([date(2020, 1, 1)]),
            "revision": self.pick([1, 2]),
        }
        innings = self.some(
            lambda: self.record(team=self.pick(TEAMS), overs=self.some(self.over, 4)),
            3,
            null=0,
        )
        return {"meta": meta, "info": self.info(), "innings": innings}

    def documents(self):
        rows_by_lineage = {}
        for _ in range(60):
            lineage = self.lineage(
                self.choice(
                    ["a.json", "B.json", "b.json", "é.json", "c/d.json", "Ｚ", "😀"]
                )
            )
            rows_by_lineage[tuple(lineage.values())] = lineage | self.document()
        rows = list(rows_by_lineage.values())
        return rows + self.choices(rows, k=8)

    def garble(self, value):
        """Return the value with random elements, at any depth, replaced by values of another type."""
        if self.random() < 0.02:
            return self.choice(
                [
                    None,
                    "",
                    "null",
                    "I\n",
                    "four",
                    "7",
                    "-7",
                    -7,
                    2012,
                    2.5,
                    True,
                    [],
                    {},
                    {"x": 1},
                ]
            )
        if isinstance(value, dict):
            return {
                key: self.garble(item)
                for key, item in value.items()
                if item is not None or self.random() < 0.5
            }
        if isinstance(value, list):
            return [self.garble(item) for item in value]
        return str(value) if isinstance(value, int) and self.random() < 0.2 else value

    def files(self):
        payloads = [self.garble(self.document()) for _ in range(40)]
        payloads.append(
            [self.garble(self.document()) for _ in range(4)]
            + [None, 3, [], {"meta": {}}]
        )
        payloads += [
            [],
            None,
            "text",
            {"meta": [], "info": {}, "innings": []},
            {"meta": {}, "info": 0, "innings": []},
        ]
        payloads += [
            {"meta": {}, "info": None, "innings": []},
            {"meta": {"é": 1}, "info": {}, "innings": {}, "Info": 1},
        ]
        texts = [
            json.dumps(payload, default=str, indent=self.choice([None, 1]))
            for payload in payloads
        ]
        texts += [
            "",
            " \r\n\t",
            "<html>",
            texts[0][:-1],
            texts[0] + "]",
            texts[0] + " ",
            texts[0],
            texts[0],
            "",
        ]
        return [
            {
                "file_name": f"drop {i % 3}/m+{i}%.json",
                "file_text": text,
                "modified_ts": self.moment(),
            }
            for i, text in enumerate(texts)
        ]

    def resends(self, files):
        texts = [self.choice(files)["file_text"] for _ in range(15)]
        names = [
            "late.json",
            *(file["file_name"] for file in self.sample(files, len(texts) - 1)),
        ]
        modified_ts = datetime(2030, 1, 1)
        return [
            {"file_name": name, "file_text": text, "modified_ts": modified_ts}
            for name, text in zip(names, texts)
        ]

    def header(self, match_number):
        first_team = self.pick(TEAMS, 0.03)
        second_team = self.pick(TEAMS[:3], 0.03)
        return {
            "match_number": match_number,
            "event_name": self.pick(EVENTS),
            "match_type": self.pick(["T20", "T20", "T20", "ODM", ""], 0.03),
            "season_match_number": self.pick([1, 1, -1000], 0.5),
            "season": self.pick(SEASONS[:3] + SEASONS[-1:], 0.03),
            "team_type": self.pick(["club", "nation"]),
            "overs": self.pick([20, 50]),
            "city": self.pick(CITIES),
            "venue": self.pick(VENUES, 0.03),
            **{
                role: self.pick(OFFICIALS, 0.03)
                for role in ("match_refree", "tv_umpire", "umpire1", "umpire2")
            },
            "match_date": self.pick(
                [
                    date(2019, 12, 1),
                    date(2019, 12, 31),
                    date(2020, 1, 1),
                    date(2020, 2, 29),
                ],
                0.03,
            ),
            "first_team": first_team,
            "second_team": second_team,
            "matach_result": self.pick(["Result Declared", "Tie", "No Result"], 0.03),
            "winner": self.pick(
                [first_team, first_team, second_team, second_team, "NA", "Nobody"], 0.03
            ),
            "toss_winner": self.pick([first_team, second_team], 0.03),
            "toss_decision": self.pick(["Bat", "Field", ""]),
            **self.lineage(self.choice("xy")),
        }

    def player(self, roster_id):
        match_fields = {
            "match_number": self.randint(-2, 130),
            "season": self.choice([999, 2009, 2010, 2012]),
        }
        name = self.choice(PLAYER_NAMES[1:] + PLAYER_NAMES[:3] * 3)
        team = self.choice(
            TEAMS[:3] if name in PLAYER_NAMES[:4] else [*TEAMS[3:], "Nobody"]
        )
        return {
            "roster_id": roster_id,
            **match_fields,
            "team": team,
            "player_name": name,
            **self.lineage("x"),
        }

    def delivery(self, delivery_id):
        return {
            "delivery_id": delivery_id,
            "match_id": self.choice([1, 2, self.randint(-5, 125)]),
            "season": self.choice([2009, 2009, 2010, 2011]),
            "team_name": self.choice([*TEAMS, *TEAMS[:3], "Nobody"]),
            "innings_no": self.choice([1, 1, 2, 2, 3]),
            "over_no": self.choice([-1, 0, 0, 0, 5, 6, 9, 10, 14, 15, 120]),
            "ball_no": self.choice([1, 2, 3, 4, 13]),
            "extra_no": self.choice([1, 1, 1, 2]),
            "wicket_no": self.choice([1, 1, 1, 2]),
            **{
                role: self.choice(PLAYER_NAMES + PLAYER_NAMES[:3] * 4)
                for role in ("bowler", "batter", "non_striker")
            },
            **{
                name: self.pick([0, 0, 0, 1, 4, 5, 6, 7, -1, 60])
                for name in ("runs", "extras", "total")
            },
            "extra_type": self.pick(EXTRAS, 0.6),
            "extra_runs": self.pick([1, 5], 0.6),
            "player_out": self.pick(PLAYER_NAMES, 0.6),
            "player_out_kind": self.pick(WICKET_KINDS, 0.4),
            "player_out_fielders": self.some(
                lambda: self.pick(PLAYER_NAMES[:3]), 3, 0.4
            ),
            **self.lineage("x"),
        }

    def rule(self, rule_id):
        kind = self.choice(RULE_KINDS)
        new_value = self.choice(VENUES if kind == "venue_alias" else CITIES)
        conditions = {"venue": self.pick(VENUES), "city": self.pick(CITIES)}
        return {
            "rule_id": rule_id,
            "rule_kind": kind,
            **conditions,
            "new_value": new_value,
        }

    def sheet(self, sheet_id):
        return {
            "sheet_id": sheet_id,
            "venue_name": self.pick(VENUES),
            "city": self.pick(CITIES),
            **{
                name: self.pick(TEXTS)
                for name in ("state_name", "country", "end_names", "pitch", "curator")
            },
            "capacity": self.pick(NUMBERS),
            "flood_light": self.pick(["1", " 0", "true", "2", ""]),
            "established_dt": self.pick([*DATES, " 1500-01-01 "]),
            "lattitude": self.pick(COORDINATES),
            "longitude": self.pick(COORDINATES),
            "updated_ts": self.pick([self.moment()], 0.3),
        }

    def ids(self, count):
        return self.sample(range(-3, count + count // 5), count)


def generate_edge_case_tables(seed=1):
    """Return a mapping from each input table to its generated records."""
    generator = _RandomDataGenerator(seed)
    sheets = [generator.sheet(sheet_id) for sheet_id in generator.ids(120)]
    tables = {
        inputs.MATCH_FILES: generator.files(),
        inputs.MATCH_RAW: generator.documents(),
        inputs.MATCH_HEADERS: [
            generator.header(match_number) for match_number in generator.ids(110)
        ],
        inputs.MATCH_PLAYERS: [
            generator.player(roster_id) for roster_id in generator.ids(150)
        ],
        inputs.MATCH_DELIVERIES: [
            generator.delivery(delivery_id) for delivery_id in generator.ids(1500)
        ],
        inputs.VENUE_RULES: [generator.rule(rule_id) for rule_id in generator.ids(16)],
        inputs.VENUE_SHEETS: sheets + sheets[:5],
    }
    return tables | {
        inputs.MATCH_RESENDS: generator.resends(tables[inputs.MATCH_FILES])
    }
