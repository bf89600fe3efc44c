"""Default job settings. Each can be overridden through a keyword argument of its job."""

from datetime import date

# The last day of the shop's 2023/24 reporting year.
REPORT_DATE = date(2024, 6, 30)
REPORT_YEAR_START = date(2023, 7, 1)

# The first day of the topics' retention window.
RETENTION_START = date(2024, 5, 1)

# Models are trained on orders before this date and score orders on or after it.
TRAINING_CUTOFF = date(2024, 6, 1)

# The dashboard's saved filters.
WATCHED_MODELS = ("Tessary", "Orlune", "Vantrel")
WATCHED_CATEGORIES = ("Saloon", "Roadster")
SHOWROOM_CATEGORIES = ("Saloon", "Crossover", "Roadster")

# CDC naming for the shop's database and its topics: <prefix>.<database>.<table>.
SHOP_DATABASE = "myCompany"
TOPIC_PREFIX = "dbserver1"
