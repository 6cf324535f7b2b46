from concurrent.futures import ThreadPoolExecutor

from tallyhouse.runtime.folders import exists
from tallyhouse.runtime.scratch import ScratchGroup, scratch_folder


def test_scratch_group_releases_only_folders_created_in_its_scope(spark):
    before_dir = scratch_folder(spark)
    with ScratchGroup() as group:
        with ScratchGroup():
            nested_dir = scratch_folder(spark)
        with ThreadPoolExecutor() as pool:
            other_thread_dir = pool.submit(scratch_folder, spark).result()
        owned_dir = scratch_folder(spark)
    after_dir = scratch_folder(spark)
    assert exists(spark, owned_dir)
    group.release()
    assert not exists(spark, owned_dir)
    assert all(
        exists(spark, folder)
        for folder in (before_dir, nested_dir, other_thread_dir, after_dir)
    )
