"""``python -m cropsignal <job> <input folder> <output folder>``; see ``cropsignal.cli``."""

from pyspark.sql import SparkSession

from .cli import main

if __name__ == "__main__":
    try:
        main()
    finally:
        active = SparkSession.getActiveSession()
        if active is not None:
            active.stop()
