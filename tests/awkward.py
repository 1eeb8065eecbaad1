"""Generate a small random dataset of edge cases that still satisfies the table constraints.

All data is synthetic, including the tokens and the deliberately malformed JSON, XML and log lines.
Values are drawn from short lists, so ties, duplicates and boundary cases are common. In each table,
about a third of the rows share one hot key.
"""

import json
import random
from datetime import datetime, timedelta

from tablesync.operators.access import ISSUER
from tablesync.sources.dataset import AS_OF
from tests.support import unsigned_token

NOW = int(AS_OF.timestamp())
JOBS = [
    (job_id, job_type)
    for job_id in ("hot", "b", "c", "d", "é", "")
    for job_type in ("sourcing", "load")
]
RUNS = ["hot", "", " r1", *[f"r{i}" for i in range(90)]]
BAD_TIMES = [
    None,
    "",
    "2024-02-30T00:00:00Z",
    "2024-01-30 23:00:00",
    "2024-01-30T24:00:00Z",
    "soon",
]

# 02:30 on this date does not exist in New York because of the DST transition.
DST_GAP = datetime(2024, 3, 10, 2, 30)
NAIVE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2023, 5, 1),
    *[DST_GAP + timedelta(microseconds=micros) for micros in (0, 1, 250000)],
    *[DST_GAP + timedelta(hours=hours) for hours in (-14, 1, 1.5, 15)],
]
TEXTS = [
    None,
    "",
    " ",
    "ab",
    " ab ",
    "AB",
    "Ab ",
    "ab\t",
    "É",
    "é",
    "__NULL__",
    "a|b",
    "0",
    "😀",
]

STEPS = [
    {"pre_step_type": "change_since_append"},
    {
        "pre_step_type": "ddb_config_pull",
        "tables": ["service", "", 7, None, "service", "absent"],
    },
    {"pre_step_type": "ddb_config_pull", "tables": ["quota", "Service"]},
    {"pre_step_type": "ddb_config_pull", "tables": []},
    {"pre_step_type": "ddb_config_pull", "tables": "quota"},
    *[{"pre_step_type": step_type} for step_type in ("other", "", 5, True, None)],
    *[{}, None, "text", [{"pre_step_type": "change_since_append"}]],
]
DOCUMENTS = [
    '{"source": {"name": "\\u00e9 \\"x\\"", "url": "https://example.com/a", "file_type": "XML"}}',
    '{"source": {"url": "https://example.com/a?b=1", "file_type": "XML"}, "output": ["x", "../y"]}',
    '{"source": {"name": 5, "url": null, "file_type": "xml"}, "batch_size": "500", "Z": 1}',
    '{"source": null, "batch_size": null, "thread_count": 2.0, "enrichment": null}',
    '{"source": [], "batch_size": 1e3, "thread_count": 9223372036854775808}',
    ' {"batch_size": -9223372036854775808, "enrichment": {"pre_flight": 1, "n": null}} ',
    *[
        "{}",
        "[{}]",
        "null",
        "7",
        "",
        '{"a": 1',
        '{"a": 1} x',
        "{}, {}",
        "{'a': 1}",
        None,
    ],
]
ITEMS = [
    '{"s": {"S": ""}, "z": {"S": "007"}, "n": {"N": "-1.0000000005"}, "e": {"N": "1.5E3"}}',
    '{"big": {"N": "1234567890123456789012345678"}, "over": {"N": "1e28"}, "word": {"N": "x"}}',
    '{"bare": 3, "two": {"S": "a", "N": "1"}, "typed": {"N": 3}, "null": null, "": {"S": 1}}',
    *["{}", "[]", '{"a"'],
]
MESSAGES = [
    "START RequestId: {id} Version: $LATEST\n",
    "END RequestId: {id}",
    "END RequestId: ",
    "REPORT RequestId: {id}\tDuration: 1000.00 ms\tBilled Duration: 1001 ms",
    "REPORT RequestId: {id}  Duration: 1000.25 ms Billed Duration: 2 ms Init Duration: 9.5 ms \n",
    "REPORT RequestId: {id} Billed Duration: 5000 ms",
    "[INFO]\t{time}\t{id}\t[Part] [STEP] lead, a=1, b=x, y=z=2,c=3, a=, run_id={run}",
    "[ERROR] {time} {id} [Part] parent_run_id=r1, run_id={run}, m=one\ntwo \r\n",
    "[CRITICAL] 2024-02-30T10:00:00.000Z {id} [Part] [not a step] run_id={run} run_id=r2",
    "[WARNING] {time} {id} [Part]",
    "[WARNING] {time} {id} [Part]x=1",
    "[ERROR] {time} {id} \n",
    *["no error here", "first line\nTERRORS", "", " START RequestId: {id}"],
]
PATHS = [
    "/",
    "/logout",
    "/css",
    "/css/a",
    "/cssx",
    "/admin",
    "/admin/",
    "/api/admin",
    "/api/user/x",
    None,
]
FEED_VALUES = {
    "item_id": ["1", "1", "2", " 3\n", "-4", "", "7x", "9223372036854775808"],
    "alt_id_type": ["A", "A", "a", " "],
    "venue_key": ["1", "1", "1", "", "1.0"],
    "alt_id": ["x &amp; y", "<![CDATA[ <b> ]]>", "&#233;", "007", ""],
    "changed_at": [
        "2024-03-10T02:30:00.25",
        "2024-03-10T02:30:00",
        "2023-05-01T00:00:00",
        "",
        "2024-02-30T00:00:00",
    ],
    "Item_Id": ["other"],
}
BAD_FILES = [
    "",
    "<feed><record>",
    "<html><body>down</html>",
    "<feed/>junk",
    "<feed/><feed/>",
]


class _EdgeCaseGenerator(random.Random):
    def skewed(self, values):
        """Return the first value with probability 1/3, otherwise a uniformly chosen value."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def moment(self, span=180):
        """Return a random timestamp near ``AS_OF``, on a 30-second grid or a microsecond off it."""
        offset = timedelta(
            seconds=30 * self.randint(-4, 2 * span),
            microseconds=self.choice([0, 0, 0, 1]),
        )
        return AS_OF - offset

    def time_text(self, span=180):
        if self.random() < 0.1:
            return self.choice(BAD_TIMES)
        return self.moment(span).strftime("%Y-%m-%dT%H:%M:%SZ")

    def event_times(self, span=180):
        event_time = self.moment(span)
        delay = self.choice([0, 1, 1, 60, 300, 599, 600, 600, 600.000001, 5000, -7200])
        return event_time, event_time + timedelta(seconds=delay)

    def with_copies(self, rows):
        return self.sample(
            rows + self.choices(rows[:5], k=len(rows) // 4), len(rows) * 5 // 4
        )

    def identifiers(self):
        keys = [
            (item_id, alt_id_type, venue_key)
            for item_id in (1, 2, 3, 4, 5, 6, None)
            for alt_id_type in ("A", "a", "", None)
            for venue_key in (1, 2, None)
        ]
        rows = [
            (
                *self.skewed(keys),
                self.skewed(TEXTS),
                self.choice([0, 0, 5, None]),
                self.choice(["Y", "Y", "Y", "y"]),
                self.skewed(NAIVE_TIMESTAMPS),
                "N",
                None,
            )
            for _ in range(140)
        ]
        return self.with_copies(rows)

    def job_configs(self):
        job_refs = [{"id": job_id, "type": job_type} for job_id, job_type in JOBS]
        job_refs += [None, {"id": "b"}, {"id": "gone", "type": "load"}]
        return [
            {
                "job_id": job_id,
                "job_type": job_type,
                "enabled": self.choice([True, True, False, None]),
                "concurrent_runs_enabled": self.choice([True, False, False, None]),
                "job_runner": self.runner(),
                "pre_steps": self.choice(
                    [
                        None,
                        "null",
                        "{}",
                        "[",
                        *[json.dumps(self.choices(STEPS, k=7))] * 8,
                    ]
                ),
                "job_param": self.choice(DOCUMENTS[:2] * 6 + DOCUMENTS),
                "next_jobs": self.choice(
                    [None, *[self.choices(job_refs, k=k) for k in (0, 1, 2, 3)]]
                ),
            }
            for job_id, job_type in JOBS
        ]

    def runner(self):
        runner_type = self.choice(
            [*["ECS_Fargate"] * 5, "Databricks", "Databricks", "ecs_fargate", None]
        )
        config = self.choice(
            [*[{"param_store_table": "store"}] * 5, {"param_store_table": ""}, None]
        )
        return {
            "type": runner_type,
            "name": self.choice(["loader", None]),
            "config": config,
        }

    def side_configs(self):
        return [
            (table, *job, self.choice(ITEMS))
            for table in ("service", "quota")
            for job in self.sample(JOBS, 8)
        ]

    def job_runs(self):
        statuses = ["WAITING", "RUNNING", "COMPLETED", "FAILED"] * 3
        statuses += ["SUCCESS", "TRIGGER_FAILED", "failed", None]
        jobs = [
            *JOBS,
            ("alt_id_sync", "sourcing"),
            (None, "load"),
            ("b", None),
            ("b", ""),
        ]
        versions = {}
        for _ in range(360):
            key = self.skewed(RUNS), self.time_text() or "2024"
            versions[key] = (
                *key,
                *self.skewed(jobs),
                "MANUAL",
                self.choice(statuses),
                self.time_text(span=self.choice([180, 3000])),
                self.time_text(span=90),
                self.time_text(span=10),
                self.choice(
                    [
                        None,
                        {},
                        *[{"parent_run_id": self.choice([*RUNS, "gone"] * 2)}] * 8,
                    ]
                ),
                self.choice([None, "", "out of memory"]),
                self.choice([None, 0, -1, NOW - 1, NOW, NOW + 1]),
            )
        return self.with_copies(list(versions.values()))

    def executions(self, job_runs):
        successful_launch = {
            "tasks": [{"task_arn": "task/1"}, {"task_arn": "task/2"}],
            "failures": [{"reason": "x"}],
        }
        launches = [
            *[successful_launch] * 9,
            None,
            {},
            {"tasks": [None]},
            {**successful_launch, "store_error": ""},
            {**successful_launch, "client_error": "denied"},
            {
                "tasks": [],
                "failures": [{"reason": "b"}, None, {"reason": None}, {"reason": "a"}],
            },
        ]
        rows = []
        for execution_id in range(160):
            run_id, version = self.choice(job_runs)[:2]
            run_id = self.choice([*[run_id] * 12, None, "unknown"])
            requested_time = self.choice(
                [None, None, "", version, version, "2020-01-01T00:00:00Z"]
            )
            rows.append(
                (
                    execution_id,
                    self.moment(self.choice([180, 180, 3000])),
                    run_id,
                    requested_time,
                    self.choice(launches),
                )
            )
        return rows

    def status_events(self):
        polls = [
            ("PENDING", None),
            *[("RUNNING", None)] * 3,
            *[("TERMINATED", "SUCCESS")] * 3,
        ]
        polls += [
            ("TERMINATED", None),
            ("INTERNAL_ERROR", "SUCCESS"),
            ("running", None),
            (None, None),
        ]
        markers = ["STARTED", "STARTED", "COMPLETED", "FAILED", "started", None]
        rows = [
            (*self.event_times(), self.randrange(4, 170), "poll", *self.choice(polls))
            for _ in range(300)
        ]
        rows += [
            (
                *self.event_times(90),
                self.skewed(range(40)),
                "marker",
                self.choice(markers),
            )
            for _ in range(240)
        ]
        for execution_id, num_polls in enumerate([250, 119, 120, 121]):
            rows += [
                (*self.event_times(), execution_id, "poll", "RUNNING")
                for _ in range(num_polls)
            ]
            rows.append(
                (
                    AS_OF + timedelta(hours=1),
                    self.moment(),
                    execution_id,
                    "poll",
                    "TERMINATED",
                    "SUCCESS",
                )
            )
        self.shuffle(rows)
        return self.with_copies([(event_id, *row) for event_id, row in enumerate(rows)])

    def payload_puts(self):
        boundary_payloads = [f'"{"é" * 4095}"' + " " * padding for padding in (0, 1)]
        boundary_payloads += [" " * size for size in (368639, 368640, 409600, 409601)]
        return [
            (put_id, self.skewed(RUNS), payload, self.choice([None, 0, NOW - 1, NOW]))
            for put_id, payload in enumerate(
                self.sample(DOCUMENTS * 8, 128) + boundary_payloads
            )
        ]

    def log_events(self):
        rows = []
        for event_id in range(600):
            message = self.choice(MESSAGES).format(
                time="2024-01-30T10:00:00.250Z",
                id=self.skewed(range(60)),
                run=self.skewed(RUNS),
            )
            rows.append(
                (
                    event_id,
                    *self.event_times(),
                    self.choice("fg"),
                    self.skewed("stuv"),
                    message,
                )
            )
        return self.with_copies(rows)

    def alert_events(self):
        rows = [
            (
                alert_id,
                *self.event_times(),
                self.skewed(["hot", "Hot", "", None, "é"]),
                "subject",
                self.choice([True, True, True, None, False]),
                self.choice([True, False, None]),
                self.choice([None, -5, 0, 1, 30_000, 90_000, 900_000]),
            )
            for alert_id in range(450)
        ]
        return self.with_copies(rows)

    def token(self):
        claims = {
            "iss": self.choice([*[ISSUER] * 8, "https://other.example.com", 5]),
            "sub": self.choice(["ü>?~~", 7, None]),
            "jti": self.skewed(["hot", "a", "b", "c", "", 1]),
            "exp": self.choice(
                [*[int(self.moment(40).timestamp())] * 12, NOW + 0.5, "9", -(2**63)]
            ),
            "scope": self.choice(["b  a", ["a", "", 1, "a", "x y"], 3]),
            "roles": self.choice(
                [["ADMIN"], ["USER", None], ["USER", "ADMIN"], "ADMIN", ["admin"]]
            ),
        }
        claims.pop(self.choice([*claims, *range(20)]), None)
        edge_case_tokens = [
            None,
            "a.b",
            "a.%%%.c",
            *map(
                unsigned_token,
                [b"[1]", b'{"a": "\xff"}', b"{} x", {"jti": "c", "exp": 2**63 - 1}],
            ),
        ]
        return (
            self.choice(edge_case_tokens)
            if self.random() < 0.1
            else unsigned_token(claims, self.random() < 0.5)
        )

    def access_log(self):
        endpoints = [("POST", "/logout")] * 2 + [("GET", path) for path in PATHS]
        return [
            (request_id, *self.event_times(60), *self.choice(endpoints), self.token())
            for request_id in range(400)
        ]

    def feed(self):
        records = []
        for _ in range(self.randint(0, 12)):
            tags = self.sample(list(FEED_VALUES), self.choice([6, 6, 6, 5, 0]))
            records.append(
                "".join(
                    f"<{tag}>{self.choice(FEED_VALUES[tag])}</{tag}>" for tag in tags
                )
            )
        return (
            "<feed><note><record/></note>"
            + "".join(f"<record>{record}</record>" for record in records)
            + "</feed>"
        )

    def feed_files(self):
        bodies = [self.feed() for _ in range(50)] + BAD_FILES * 2
        return [
            (file_id, *self.skewed([*JOBS, ("gone", "load")]), self.moment(), body)
            for file_id, body in enumerate(bodies)
        ]


def tables(seed):
    """Generate the rows of every table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    job_runs = generator.job_runs()
    return {
        "alt_ids": generator.identifiers(),
        "alt_ids_copy": generator.identifiers(),
        "job_configs": generator.job_configs(),
        "side_configs": generator.side_configs(),
        "job_runs": job_runs,
        "executions": generator.executions(job_runs),
        "status_events": generator.status_events(),
        "payload_puts": generator.payload_puts(),
        "log_events": generator.log_events(),
        "alert_events": generator.alert_events(),
        "access_log": generator.access_log(),
        "feed_files": generator.feed_files(),
    }
