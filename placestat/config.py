"""Business rules shared by the cleaning jobs and the reports.

Every value here is a domain fact of the placement data (code dictionaries,
placeholder spellings, category sets, salary bands, column limits).  They sit
in one frozen object so a deployment with other colleges or codes can pass
its own `Rules` instead of editing the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rules:
    # Offer sources that count as a campus placement.
    campus_sources: tuple[str, ...] = ("On-Campus", "Off-Campus", "Pool")

    # Company names that mean "no company"; compared after trim + upper-case.
    placeholder_companies: tuple[str, ...] = (
        "NA", "N/A", "N.A", "N.A.", "NA.", "NONE", "NIL", "-", "--",
    )

    # Valid colleges of the stored tables.
    colleges: tuple[str, ...] = ("KIET", "KIEW", "KIEK")

    # College code at characters 3-4 of an upper-cased roll number.
    college_codes: dict[str, str] = field(default_factory=lambda: {
        "JN": "KIEW", "B2": "KIET", "6Q": "KIEK",
    })

    # Branch code at characters 7-8 of an upper-cased roll number.
    branch_codes: dict[str, str] = field(default_factory=lambda: {
        "01": "CIVIL", "02": "EEE", "03": "MECH", "04": "ECE", "05": "CSE",
        "42": "CSM", "43": "CAI", "44": "CSD", "45": "AID", "46": "CSC",
    })

    # Fallbacks when neither a cell nor the roll number names them.
    default_college: str = "KIET"
    default_branch: str = "CSE"

    # Salary bands: (lower bound in LPA, label, order); the last is the rest.
    ctc_bands: tuple[tuple[float, str, int], ...] = (
        (20, "20+ LPA", 6),
        (12, "12-20 LPA", 5),
        (8, "8-12 LPA", 4),
        (5, "5-8 LPA", 3),
        (3, "3-5 LPA", 2),
    )
    lowest_band: tuple[str, int] = ("Below 3 LPA", 1)

    # Serial-number columns dropped from uploaded sheets (normalised names).
    serial_columns: tuple[str, ...] = ("sno", "s.no", "so", "s.o", "slno", "sl_no")

    # Column aliases, applied in order when the target is absent or blank.
    column_aliases: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("student_name", ("name",)),
        ("roll_no", ("rollno", "roll_number")),
        ("company_name", ("company",)),
        ("ctc_lpa", ("package", "ctc")),
    )

    # Columns a routed sheet must have for its file to load.
    required_columns: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "placements": ("roll_no", "student_name", "company_name", "ctc_lpa"),
        "fmml": ("roll_no", "student_name"),
        "khub": ("student_name", "company_name", "ctc_lpa"),
    })

    # Sheet-name patterns per upload type (lower-cased, white space removed).
    sheet_patterns: tuple[tuple[str, tuple[str, ...], int], ...] = (
        ("placements", ("placement", "placed"), 1),
        ("fmml", ("fmml",), 2),
        ("khub", ("khub",), 3),
    )

    # Stored-column limits (characters, or exclusive numeric bounds).
    max_roll_no: int = 20
    max_branch: int = 50
    max_phone: int = 15
    max_email: int = 100
    pct_bound: int = 1000      # decimal(5,2) holds below 1000
    cgpa_bound: int = 100      # decimal(4,2) holds below 100
    ctc_bound: int = 10000     # decimal(6,2) holds below 10000
    score_bound: int = 1000    # decimal(5,2)

    # Defaults of new KHUB memberships.
    khub_activity: str = "Placement"
    khub_club: str = "KHUB"


DEFAULT_RULES = Rules()

UPLOAD_TYPES = ("placements", "fmml", "khub")
