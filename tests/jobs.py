"""The jobs that carry reference SQL, by name."""

from pathlib import Path

import citycams.plans
from citycams.jobs import JOBS

_SQL = {path.stem for path in Path(citycams.plans.__file__).parent.glob("*.sql")}
JOBS_WITH_SQL = {name: job for name, job in JOBS.items() if name in _SQL}
