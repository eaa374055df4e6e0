"""Entity specs of the master-data snapshots and the workflow codes.

An entity spec says which snapshot form carries the entity, how its source
fields map to typed columns, which columns form the key, which are compared
to decide whether a stored row changed, and whether deletes are soft.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class EntitySpec:
    name: str
    form_id: int
    # (source field, column, Spark type) of fields that must hold integers.
    int_fields: tuple[tuple[str, str, str], ...]
    # (source field, column) of text fields, kept exactly as sent.
    text_fields: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    compared: tuple[str, ...]
    soft_delete: bool = True
    # Columns of the mirror that the snapshot never carries (kept on update).
    extra_columns: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [c for _, c, _ in self.int_fields] + [c for _, c in self.text_fields]

    @property
    def mirror_columns(self) -> list[str]:
        audit = ["deleted", "added", "modified"] if self.soft_delete else []
        return self.mirror_order + [c for c, _ in self.extra_columns] + audit

    @property
    def mirror_order(self) -> list[str]:
        return MIRROR_ORDER.get(self.name, self.columns)


# Snapshot form ids of the six master-data entities.
FORM_POSITIONS = 21530901
FORM_PERSONNEL = 21530902
FORM_RAILWAYS = 21530903
FORM_ENTERPRISES = 21530904
FORM_CREWS = 21530905
FORM_LINKS = 21530907

RAILWAYS = EntitySpec(
    name="railways", form_id=FORM_RAILWAYS,
    int_fields=(("dor_kod", "dor_kod", "bigint"),),
    text_fields=(("Name", "name"), ("Sname", "sname")),
    key=("dor_kod",), compared=("name", "sname"), soft_delete=False,
)
POSITIONS = EntitySpec(
    name="positions", form_id=FORM_POSITIONS,
    int_fields=(("Dol_id", "dol_id", "bigint"),),
    text_fields=(("Name", "name"), ("SName", "sname"), ("VName", "vname")),
    key=("dol_id",), compared=("name", "sname", "vname"),
)
ENTERPRISES = EntitySpec(
    name="enterprises", form_id=FORM_ENTERPRISES,
    int_fields=(("Pred_id", "pred_id", "bigint"), ("Dor_Kod", "dor_kod", "bigint"),
                ("Vd_Id", "vd_id", "int"), ("GR_id", "gr_id", "int")),
    text_fields=(("Name", "name"), ("SName", "sname"), ("VName", "vname")),
    key=("pred_id",), compared=("dor_kod", "vd_id", "name", "sname", "vname", "gr_id"),
)
CREWS = EntitySpec(
    name="crews", form_id=FORM_CREWS,
    int_fields=(("Pred_id", "pred_id", "bigint"), ("Podr_Id", "podr_id", "bigint"),
                ("Podr_Nom", "podr_num", "int")),
    text_fields=(("Name", "name"), ("SName", "sname"), ("VName", "vname")),
    key=("pred_id", "podr_id"), compared=("podr_num", "name", "sname", "vname"),
)
PERSONNEL = EntitySpec(
    name="personnel", form_id=FORM_PERSONNEL,
    int_fields=(("Pred_id", "pred_id", "bigint"), ("Sotr_Id", "sotr_id", "bigint"),
                ("Podr_id", "podr_id", "bigint"), ("Dol_Id", "dol_id", "bigint")),
    text_fields=(("Name", "name"), ("First_Name", "first_name"), ("Last_Name", "last_name"),
                 ("PERSONID", "personid")),
    key=("pred_id", "sotr_id"),
    compared=("podr_id", "dol_id", "name", "first_name", "last_name", "personid"),
    extra_columns=(("login", "string"), ("tpperson", "string"), ("email", "string")),
)
LINKS = EntitySpec(
    name="links", form_id=FORM_LINKS,
    int_fields=(("pred_v_id", "pred_v_id", "bigint"), ("pred_n_id", "pred_n_id", "bigint")),
    text_fields=(),
    key=("pred_v_id", "pred_n_id"), compared=(), soft_delete=False,
)

# Column order of the mirror tables.
MIRROR_ORDER = {
    "enterprises": ["pred_id", "dor_kod", "vd_id", "name", "sname", "vname", "gr_id"],
    "crews": ["pred_id", "podr_id", "podr_num", "name", "sname", "vname"],
    "personnel": ["pred_id", "sotr_id", "podr_id", "dol_id", "name", "first_name", "last_name",
                  "personid"],
}

# Entities in the order a master sync applies them.
ENTITIES = (RAILWAYS, POSITIONS, ENTERPRISES, CREWS, PERSONNEL, LINKS)
BY_FORM = {spec.form_id: spec for spec in ENTITIES}
BY_NAME = {spec.name: spec for spec in ENTITIES}

# Mirror table of each entity.
MIRROR_TABLE = {
    "railways": "railway_mirror", "positions": "position_mirror",
    "enterprises": "enterprise_mirror", "crews": "crew_mirror",
    "personnel": "staff_mirror", "links": "link_mirror",
}

# Change type that marks a deleted record.
DELETE_MARK = "D"

# Work status codes reported to the work-order service.
WORK_NO_BRIEFING = 2
WORK_ASSIGNED = 3
WORK_EXECUTED = 4

# LMS result status codes.
LMS_FAILED = 0
LMS_PASSED = 1
LMS_IN_PROGRESS = 3
LMS_NOT_STARTED = 4

# Log module and codes of the audit log.
LOG_MODULE = 1
LOG_CODE_MODULE = 1
LOG_CODE_MASTER_SYNC = 2
LOG_CODE_WORK_ORDERS = 3
LOG_CODE_LMS = 4

# Pass marks by LMS content designer: designer 1 passes at 90 percent or more,
# designer 2 only at exactly 100. Other designers pass whatever the score.
DESIGNER_AT_LEAST, PASS_AT_LEAST = 1, 90
DESIGNER_EXACT, PASS_EXACT = 2, 100

# A started briefing expires after this many seconds.
BRIEFING_TIME_LIMIT_S = 1200

# From this hour on, work orders are also requested for the next day.
NEXT_DAY_FROM_HOUR = 20

# Enterprise business kinds and groups whose crews receive work orders.
LINE_KIND_RANGE = (900, 999)
LINE_GROUP = 70
