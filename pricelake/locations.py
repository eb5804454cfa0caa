"""Storage locations for a deployment."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Locations:
    """Paths or URIs, all of which must be accessible from every executor."""

    downloads: str
    samples: str
    bronze: str
    ledger: str
    warehouse: str
    arrivals: str
    reports: str

    @classmethod
    def under(cls, root: str) -> "Locations":
        """Build the standard layout, with one subfolder of ``root`` per location."""
        return cls(**{field.name: f"{root}/{field.name}" for field in fields(cls)})

    def source_folder(self, mode: str) -> str:
        """Return the input folder for a load. There is no default mode, since the wrong one purges bronze."""
        folders = {"real": self.downloads, "sample": self.samples}
        if mode not in folders:
            raise ValueError(f"The mode must be 'real' or 'sample', not {mode!r}")
        return folders[mode]
