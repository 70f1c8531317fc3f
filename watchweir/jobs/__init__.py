"""End-to-end batch jobs that process their inputs and write to an output folder.

Each job writes only to subfolders that it names itself. Exports and archive compaction overwrite their
previous output, the event store appends, and every other job requires a folder it has not written to before.
"""
