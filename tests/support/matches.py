"""A synthetic match small enough to score by hand, and helpers for writing landing files."""

import gzip
import json
import os
from datetime import UTC, datetime

UPLOAD_TS = datetime(2012, 4, 12, 8, 30)


def ball(batter, bowler, non_striker, runs, out=None, **extras):
    extra_runs = sum(extras.values())
    record = {"batter": batter, "bowler": bowler, "non_striker": non_striker}
    record["runs"] = {"batter": runs, "extras": extra_runs, "total": runs + extra_runs}
    if extras:
        record["extras"] = extras
    if out:
        record["wickets"] = [
            {"player_out": batter, "kind": out, "fielders": [{"name": "B1"}]}
        ]
    return record


def match(**info):
    """Build a match document, overriding its default info fields with ``info``.

    Alpha score 13 for 1 from five deliveries, one of which has two extra types; Beta score 7 from two.
    """
    players = ("A1", "B3", "A2")
    first_over = [
        ball(*players, 4),
        ball(*players, 0, wides=1),
        ball(*players, 0, noballs=1, byes=2),
    ]
    second_over = [ball("A2", "B2", "A1", 5), ball("A1", "B2", "A2", 0, out="caught")]
    chase_over = [ball("B1", "A3", "B2", 6), ball("B1", "A3", "B2", 1)]
    default_info = {
        "match_type": "T20",
        "season": 2012,
        "overs": 20,
        "event": {"name": "Cup", "match_number": "9"},
        "dates": ["2012-04-10", "2012-04-11"],
        "city": "Bangalore",
        "venue": "M.Chinnaswamy Stadium, Bangalore",
        "teams": ["Alpha", "Beta"],
        "players": {"Beta": ["B1", "B2", "B3"], "Alpha": ["A1", "A2", "A3"]},
        "officials": {"match_referees": ["R1"], "umpires": ["U1", "U2"]},
        "toss": {"winner": "Beta", "decision": "field"},
        "outcome": {"winner": "Alpha"},
    }
    return {
        "meta": {"data_version": "1.0.0", "created": "2012-04-12", "revision": 1},
        "info": default_info | info,
        "innings": [
            {
                "team": "Alpha",
                "overs": [
                    {"over": 0, "deliveries": first_over},
                    {"over": 1, "deliveries": second_over},
                ],
            },
            {"team": "Beta", "overs": [{"over": 0, "deliveries": chase_over}]},
        ],
    }


def make_file_records(contents):
    """Build match_files records from a mapping of file name to raw text or a JSON-serializable value."""
    return [
        {
            "file_name": name,
            "file_text": content if isinstance(content, str) else json.dumps(content),
            "modified_ts": UPLOAD_TS,
        }
        for name, content in contents.items()
    ]


def write_landing_files(landing_dir, records):
    """Write match_files records to disk, compressing those named ``*.gz``, and return the directory path."""
    for record in records:
        path = landing_dir / record["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        content = record["file_text"].encode()
        path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
        mtime = record["modified_ts"].replace(tzinfo=UTC).timestamp()
        os.utime(path, ns=(round(mtime * 1000) * 10**6,) * 2)
    return str(landing_dir)
