-- uses: content_copies
SELECT table_owner, table_name, if(viewer_copies = 0, 'source', 'viewer') AS side,
    * EXCLUDE (table_owner, table_name, source_copies, viewer_copies), source_copies + viewer_copies AS copies
FROM content_copies
WHERE source_copies = 0 OR viewer_copies = 0
