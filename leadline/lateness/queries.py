"""Lateness queries for open order lines over a directory of source tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from leadline.domain import DEFAULT_RUN_DATE, LINE_KEY
from leadline.functions.sql import quoted
from leadline.lateness.management import build_ageing_summary, worklists
from leadline.report.sub_status import SUB_STATUS
from leadline.report.topics import ReportInputs, enrich_lines
from leadline.timeline.loading import StageFile, build_timeline
