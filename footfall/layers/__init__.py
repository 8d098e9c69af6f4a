"""The four warehouse layers: raw messages (stg), typed tables (ods), entities (dds) and marts (dm)."""
