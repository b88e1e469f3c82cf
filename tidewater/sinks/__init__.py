"""Writers: quoted CSV, catalog tables with a physical layout, JSON zones, guarded inserts."""
