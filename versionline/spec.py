"""Column roles of a Type 2 history table."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class HistorySpec:
    """Names the roles the merge gives to each column.

    keys     -- business key columns; one timeline per key value
    tracked  -- columns whose change opens a new version
    carried  -- columns copied along with a version but never versioned
    start    -- text column holding the version's start date
    end      -- text column holding the version's end (next start); NULL when open
    current  -- boolean column flagging the current version
    date_format -- pattern of the start/end text, or None when start and end
                   are native DATE or TIMESTAMP columns
    """

    keys: tuple[str, ...] = ("Id",)
    tracked: tuple[str, ...] = ("address",)
    carried: tuple[str, ...] = ("firstName", "lastName")
    start: str = "movedIn"
    end: str = "movedOut"
    current: str = "status"
    date_format: str | None = "dd-MM-yyyy"

    @property
    def update_columns(self) -> list[str]:
        """Columns of an update row, in output order."""
        return [*self.keys, *self._value_columns, self.start]

    @property
    def history_columns(self) -> list[str]:
        """Columns of a history row, in output order."""
        return [*self.update_columns, self.end, self.current]

    @property
    def _value_columns(self) -> list[str]:
        # Output order of the non-key columns: carried names first, then the
        # tracked columns, as the stored table lays them out.
        return [*self.carried, *self.tracked]

    @property
    def tie_columns(self) -> list[str]:
        """Columns that order rows sharing a key and a start date."""
        return [*self.tracked, *self.carried]


CLIENT_ADDRESS = HistorySpec()
