"""Defaults for the predefined queries. The underlying functions accept these as arguments."""

from datetime import datetime

from tickloom.operators.grid import Grid

REPORT_HOURS = Grid(datetime(2021, 11, 20), datetime(2021, 11, 23, 9))
SCHEDULED_HOURS = Grid(datetime(2021, 11, 23, 4), REPORT_HOURS.end)
STATE_CUTOFF = datetime(2021, 11, 21, 12)
REQUESTED_HOUR = datetime(2021, 11, 24, 6)
TRAINING_CUTOFF = datetime(2021, 11, 22)
WATCHED_SECURITY = "id_44"
HEAD_ROWS = 50
