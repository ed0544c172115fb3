"""Category constants of the usage report.

Every metric binds its filters to the values here, so a platform that renames
a worker module or adds a training implementation changes one place only.
Values are compared exactly: case and white space matter.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# actions.type_id codes of the two action kinds the report counts.
SAVE_ACTION = 1
LOGIN_ACTION = 2

# jobs.state of a job that ran to completion; only these carry a runtime.
FINISHED_STATE = "FINISHED"

# jobs.type labels of the four document operations, in report order.
DOC_CREATED = "Create Document"
DOC_DUPLICATED = "Duplicate Document"
DOC_EXPORTED = "Export Document"
DOC_DELETED = "Delete Document"
DOCUMENT_OPERATIONS = (DOC_CREATED, DOC_DUPLICATED, DOC_EXPORTED, DOC_DELETED)

# jobs.module_name values behind the job counters.
LA_MODULES = ("NcsrLaModule", "LaModule")
HTR_MODULE = "CITlabHtrAppModule"
KWS_MODULE = "KwsModule"

# jobs.job_impl values of the four runtime families, in report order.
RUNTIME_FAMILIES: dict[str, tuple[str, ...]] = {
    "htr": ("CITlabHtrJob",),
    "ocr": ("FinereaderOcrJob",),
    "la": ("CITlabAdvancedLaJobMultiThread",),
    "training": ("CITlabHtrTrainingJob", "CITlabHtrPlusTrainingJob"),
}

# Case-sensitive substring of session_history.useragent that marks a session
# of the Android scanning app; uploads tied to such sessions are "mobile".
MOBILE_AGENT_MARKER = "Android"

# Leaderboard lengths of the report.
UPLOADERS_TOP = 6
MOBILE_UPLOADERS_TOP = 6
SAVERS_TOP = 6
RUNTIME_TOP = {"htr": 5, "ocr": 5, "la": 5, "training": 6}

# Page range lists name pages from 1 to this bound; tokens outside are junk.
MAX_PAGE_NUMBER = 100_000


@dataclass(frozen=True)
class Categories:
    """Overridable bundle of the constants above, passed to metric builders."""

    save_action: int = SAVE_ACTION
    login_action: int = LOGIN_ACTION
    finished_state: str = FINISHED_STATE
    document_operations: tuple[str, ...] = DOCUMENT_OPERATIONS
    la_modules: tuple[str, ...] = LA_MODULES
    htr_module: str = HTR_MODULE
    kws_module: str = KWS_MODULE
    runtime_families: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: dict(RUNTIME_FAMILIES)
    )
    mobile_agent_marker: str = MOBILE_AGENT_MARKER
    runtime_top: dict[str, int] = field(default_factory=lambda: dict(RUNTIME_TOP))


DEFAULT_CATEGORIES = Categories()
