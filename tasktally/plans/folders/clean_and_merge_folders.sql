SELECT * FROM folder_merged
