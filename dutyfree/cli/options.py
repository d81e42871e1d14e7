"""Shared CLI option groups and the context that builds job inputs from them."""

from argparse import Namespace
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dutyfree import storage
from dutyfree.plans.detected_loads import FORMATS
from dutyfree.reports import all_queries
from dutyfree.sinks.tables import Warehouse
from dutyfree.sources.archive import VisitArchive
from dutyfree.sources.database import DEFAULT_RANGES, DumpedDatabase, JdbcDatabase
from dutyfree.sources.flight_files import (
    list_file_dates,
    number_lines,
    read_flight_lines,
)
from dutyfree.sources.topic import FolderTopic, KafkaTopic, Topic
from dutyfree.streaming.runner import AVAILABLE_NOW, preview

OPTIONS = {
    "warehouse": {
        "--warehouse": {"required": True, "help": "folder of the warehouse tables"},
        "--database": {
            "default": "dutyfree",
            "help": "their database in the catalog (default: %(default)s)",
        },
    },
    "files": {"--files": {"required": True, "help": "folder of the files to read"}},
    "dates": {
        "--dates": {
            "nargs": "+",
            "type": date.fromisoformat,
            "help": "days to read (default: all)",
        }
    },
    "days": {
        "--first-day": {
            "required": True,
            "type": date.fromisoformat,
            "help": "start of the range",
        },
        "--last-day": {
            "required": True,
            "type": date.fromisoformat,
            "help": "its end, inclusive",
        },
    },
    "output": {"--output": {"required": True, "help": "folder to write to"}},
    "result": {
        "--output": {
            "help": "new Parquet folder for the result (default: print its first rows)"
        }
    },
    "source": {
        "--source": {
            "required": True,
            "help": "JDBC address, or a folder with a Parquet dump of the tables",
        },
        "--user": {"help": "database user"},
        "--password-file": {"help": "file that holds the user's password"},
    },
    "table": {
        "--table": {
            "default": "flights",
            "help": "table to read (default: %(default)s)",
        }
    },
    "ranges": {
        "--split-by": {
            "default": "id",
            "help": "integer column that splits the read (default: %(default)s)",
        },
        "--ranges": {
            "type": int,
            "default": DEFAULT_RANGES,
            "help": "parallel reads (default: %(default)s)",
        },
    },
    "mark": {
        "--check-column": {
            "required": True,
            "help": "rising column that tells new rows from old",
        },
        "--last-value": {
            "required": True,
            "help": "its last imported value, used until a mark has been saved",
        },
    },
    "initial": {
        "--initial-table": {
            "help": "flights to start from: a catalog table or parquet.`<path>`"
        }
    },
    "tolerance": {
        "--max-bad-records": {
            "type": int,
            "default": 0,
            "help": "records that may be left out",
        }
    },
    "topic": {
        "--topic": {
            "required": True,
            "help": "Kafka topic, or without --kafka a folder of Parquet messages",
        },
        "--kafka": {"help": "Kafka bootstrap servers"},
        "--topic-option": {
            "action": "append",
            "default": [],
            "metavar": "KEY=VALUE",
            "help": "for Spark's connector",
        },
    },
    "archive": {
        "--archive": {"required": True, "help": "folder of the Parquet visit archive"},
        "--history": {
            "help": "older visits that belong to the archive but are only read"
        },
    },
    "snapshots": {
        "--snapshots": {"required": True, "help": "folder of the rollup snapshots"}
    },
    "stream": {
        "--checkpoint": {
            "required": True,
            "help": "this job's own folder for its progress",
        },
        "--trigger": {
            "help": f"interval such as '30 seconds', or {AVAILABLE_NOW} (default: the job's own)"
        },
    },
    "state": {
        "--state-partitions": {
            "type": int,
            "help": "parts of a new checkpoint's state (default: shuffle partitions)",
        }
    },
    "detection": {
        "--format": {
            "choices": FORMATS,
            "default": "json",
            "help": "of the files (default: %(default)s)",
        },
        "--into": {"required": True, "help": "warehouse table to create or append to"},
        "--partition-by": {
            "help": "column to partition a new table by, if it is detected as a date"
        },
    },
    "day": {
        "--day": {
            "required": True,
            "type": date.fromisoformat,
            "help": "date of the last file to count",
        }
    },
    "data": {
        "--data": {
            "required": True,
            "help": "folder that holds the input tables as <name>.parquet",
        }
    },
    "query": {
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        }
    },
    "statement": {"statement": {"help": "a SQL query"}},
    "views": {
        "--view": {
            "action": "append",
            "default": [],
            "metavar": "NAME=SQL",
            "help": "one more view",
        }
    },
}


@dataclass
class Run:
    """The Spark session and parsed arguments for a command."""

    spark: SparkSession
    args: Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.database, self.args.warehouse)

    @property
    def archive(self) -> VisitArchive:
        return VisitArchive(self.warehouse, self.args.archive, self.args.history)

    @property
    def dates(self) -> list[date]:
        file_dates = self.args.dates or list_file_dates(self.spark, self.args.files)
        if not file_dates:
            raise SystemExit(
                f"{self.args.files} holds no file named like 2019-05-20.json"
            )
        return file_dates

    @property
    def lines(self) -> DataFrame:
        return number_lines(read_flight_lines(self.spark, self.args.files, self.dates))

    @property
    def source(self) -> JdbcDatabase | DumpedDatabase:
        if not self.args.source.startswith("jdbc:"):
            return DumpedDatabase(self.spark, self.args.source)
        credentials = {"user": self.args.user} if self.args.user else {}
        if self.args.password_file:
            credentials["password"] = storage.read_text(
                self.spark, self.args.password_file
            ).rstrip("\r\n")
        return JdbcDatabase(self.spark, self.args.source, credentials)

    @property
    def topic(self) -> Topic:
        name = self.args.topic
        options = dict(option.split("=", 1) for option in self.args.topic_option)
        return (
            KafkaTopic(self.args.kafka, name, options)
            if self.args.kafka
            else FolderTopic(name, options)
        )

    @property
    def messages(self) -> DataFrame:
        return self.topic.subscribe(self.spark)

    @property
    def stream(self) -> dict[str, str | int]:
        """The checkpoint and any other streaming options that were set, as keyword arguments for a job."""
        option_names = ("checkpoint", "trigger", "state_partitions")
        return {
            name: value
            for name in option_names
            if (value := getattr(self.args, name, None))
        }

    def deliver(self, df: DataFrame) -> None:
        """Write the DataFrame as Parquet, or print its first rows if no output directory is set."""
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            preview(df, 50)
