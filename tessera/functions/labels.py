"""Attack categories of connection labels, as a literal map expression."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known raw labels (with their trailing dot) and the attack category of each.
ATTACK_CATEGORY = {
    "normal.": "normal",
    "back.": "dos", "land.": "dos", "neptune.": "dos", "pod.": "dos", "smurf.": "dos", "teardrop.": "dos",
    "buffer_overflow.": "u2r", "loadmodule.": "u2r", "perl.": "u2r", "rootkit.": "u2r",
    "ftp_write.": "r2l", "guess_passwd.": "r2l", "imap.": "r2l", "multihop.": "r2l", "phf.": "r2l",
    "spy.": "r2l", "warezclient.": "r2l", "warezmaster.": "r2l",
    "ipsweep.": "probe", "nmap.": "probe", "portsweep.": "probe", "satan.": "probe",
}
# Fixed class id of each category; "attack" is any label not listed above.
CATEGORY_ID = {"normal": 0, "dos": 1, "u2r": 2, "r2l": 3, "probe": 4, "attack": 5}
UNKNOWN_CATEGORY = "attack"


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def attack_category(raw_label: Column, split: Column) -> Column:
    """Category of a raw label; unknown labels are ``attack`` in test rows and fail the job in train rows."""
    known = F.try_element_at(_literal_map(ATTACK_CATEGORY), raw_label)
    unknown_in_train = F.raise_error(F.concat(F.lit("unknown training label: "), F.coalesce(raw_label, F.lit("NULL"))))
    return (
        F.when(known.isNotNull(), known)
        .when(split == "train", unknown_in_train.cast("string"))
        .otherwise(F.lit(UNKNOWN_CATEGORY))
    )


def category_id(category: Column) -> Column:
    return F.try_element_at(_literal_map(CATEGORY_ID), category).cast("int")
