"""Storage paths for the layers of a data lake."""

from dataclasses import dataclass
from typing import Self


@dataclass(frozen=True)
class Lake:
    """Paths to the three layers and to the checkpoint state used to resume jobs."""

    bronze: str
    silver: str
    gold: str
    state: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Return the default layout: four sibling directories under `root`."""
        return cls(
            *(
                f"{root.rstrip('/')}/{name}"
                for name in ("bronze", "silver", "gold", "state")
            )
        )
