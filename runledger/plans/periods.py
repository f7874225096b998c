"""Fixed dates that the predefined queries use instead of the current time, so that results are reproducible."""

from datetime import datetime, timedelta, timezone

AS_OF = datetime(2024, 3, 10, tzinfo=timezone.utc)
TRAINING_CUTOFF = AS_OF - timedelta(weeks=2)
FORECAST_START = AS_OF - timedelta(weeks=1)
