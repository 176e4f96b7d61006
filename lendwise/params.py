"""Default parameters of the circulation reports.

Every job takes these as arguments; the values here are only defaults. The
report day is a parameter so that a rerun over the same snapshot gives the
same answer, whatever the wall clock says.
"""

import datetime

# Day the reports are computed for; loans still open are aged up to it.
REPORT_DAY = datetime.date(2026, 4, 13)

# Extra days past the allowance after which an open loan counts as lost.
LOST_THRESHOLD_DAYS = 14

# Range of lost-loan thresholds offered to users, inclusive.
THRESHOLD_RANGE = (7, 45)

# Share of each time series (oldest first) used to train the back-tests.
TRAIN_FRACTION = 0.8

# Share of eligible loans held out to test the late-return classifier.
TEST_FRACTION = 0.25

# Seed of the stratified split.
SPLIT_SEED = 42

# Opening hours: first and last checkout hour shown in hourly usage.
OPENING_HOURS = (8, 20)

# Cutoff on the late probability above which a loan is flagged late.
LATE_CUTOFF = 0.5

# Copies given to a placeholder catalog row for an uncatalogued book.
DEFAULT_COPIES = 2

# Season lengths of the demand (months) and availability (days) models.
MONTHS_PER_YEAR = 12
DAYS_PER_WEEK = 7

# Depth of the availability regression tree.
TREE_MAX_DEPTH = 8

# Rows shown in the top-k reports.
TOP_TITLES = 10
TOP_RISKS = 20
TOP_LOST = 20
RISK_LABELS = 10
